"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the input tables by their names and returns the
rows the job of the same name must return, as a bag. The tests run both and
compare. Jobs that reach the same report by another way share its file. What
several statements start from stands once under ``shared/``; a statement names
it in braces.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent
SAME_REPORT = ("backfill_rerun", "daily_screening_run", "report_sorted", "report_to_database_local",
               "resume_after_stop",)


def reference_sql() -> dict[str, str]:
    """Job name to its reference SQL text."""
    texts = {p.stem: p.read_text(encoding="utf-8") for p in sorted(HERE.glob("*.sql"))}
    # The report names the histories, so it comes first.
    for name in ("fraud_report", "terminal_history", "blacklist_history"):
        shared = (HERE / "shared" / f"{name}.sql").read_text(encoding="utf-8").rstrip()
        texts = {job: text.replace(f"{{{name}}}", shared) for job, text in texts.items()}
    return texts | dict.fromkeys(SAME_REPORT, texts["fraud_report_batch"])
