"""Reporting for skipped inputs, such as unreadable files and plants that cannot be forecast."""

import logging

from pyspark.sql import DataFrame

from galeframe.runtime.workspace import new_scratch_path

MAX_LOGGED_PROBLEMS = 50

logger = logging.getLogger("galeframe")


def report_problems(
    title: str, problems_df: DataFrame, path: str | None = None
) -> None:
    """Log one warning per row of ``problems_df``, up to ``MAX_LOGGED_PROBLEMS``.

    If ``path`` is given, the full report is written there as Parquet. Otherwise, it is written to the
    checkpoint directory when it exceeds the logging limit.
    """
    first_rows = problems_df.take(MAX_LOGGED_PROBLEMS + 1)
    for problem in first_rows[:MAX_LOGGED_PROBLEMS]:
        fields = (
            f"{name}={value!r}"
            for name, value in problem.asDict().items()
            if value is not None
        )
        logger.warning("%s: %s", title, ", ".join(fields))
    if path is None and len(first_rows) > MAX_LOGGED_PROBLEMS:
        path = new_scratch_path(problems_df.sparkSession, "report")
        logger.warning("%s: the full list is in %s", title, path)
    if path is not None:
        problems_df.write.parquet(path)


def report_path(folder: str | None, name: str) -> str | None:
    """Return the output path for the named report, or ``None`` if ``folder`` is ``None``."""
    return folder and f"{folder}/{name}"
