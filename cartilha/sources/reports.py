"""Human-readable Markdown reports. Each run writes a new file, preserving earlier reports."""

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from cartilha.sources import files


def format_markdown_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    def format_row(cells: Sequence) -> str:
        escaped_cells = (
            "" if cell is None else str(cell).replace("|", "\\|") for cell in cells
        )
        return "| " + " | ".join(escaped_cells) + " |"

    return "\n".join(
        [format_row(header), format_row(["---"] * len(header)), *map(format_row, rows)]
    )


def publish_report(
    spark: SparkSession, folder: str, name: str, blocks: Iterable[str]
) -> str:
    """Write the blocks to a timestamped Markdown file and return its path."""
    path = files.join(folder, f"{name}-{files.utc_timestamp()}.md")
    files.write_text(spark, path, "\n\n".join(blocks) + "\n")
    return path
