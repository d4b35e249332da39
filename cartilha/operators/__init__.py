"""Domain-independent DataFrame operators. All of them tolerate hot keys."""
