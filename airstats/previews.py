"""DataFrame previews for job logs."""

import logging

from pyspark.sql import DataFrame


def log_rows(logger: logging.Logger, title: str, df: DataFrame, num_rows: int) -> None:
    """Log the first ``num_rows`` rows as an aligned table, without truncating values."""
    rows = (
        df.limit(num_rows)
        .selectExpr(*(f"string(`{name}`)" for name in df.columns))
        .collect()
    )
    table = [
        df.columns,
        *(["NULL" if cell is None else cell for cell in row] for row in rows),
    ]
    widths = [max(map(len, column)) for column in zip(*table)]
    lines = (
        "  ".join(cell.ljust(width) for cell, width in zip(row, widths)).rstrip()
        for row in table
    )
    logger.info("%s\n%s", title, "\n".join(lines))
