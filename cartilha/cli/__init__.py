"""Command-line interface with one subcommand per job, for manual or scheduled runs."""
