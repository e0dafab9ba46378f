"""Parse pages into a standalone table, quarantining and reporting rejected rows."""

from pyspark.sql import DataFrame

from rookmill.operators import pages
from rookmill.sources.quarantine import QuarantineResult, write_with_quarantine


def extract_texts(fetches: DataFrame, output_folder: str) -> QuarantineResult:
    """Write the title and main text of every valid fetch, deduplicated by ``fetch_id``."""
    parsed = pages.parse(pages.validate_fetches(fetches))
    texts = parsed.select(
        "fetch_id", "url", "title", "content", "base_url", "reject_reason"
    )
    return _write(texts.dropDuplicates(["fetch_id"]), "fetch_id", output_folder)


def extract_dump(dump: DataFrame, output_folder: str) -> QuarantineResult:
    """Write the URL, title, text and links of every ``(page_id, url, html)`` row."""
    parsed = pages.parse(pages.validate_dump(dump))
    columns = (
        "page_id",
        "url",
        "title",
        "content",
        "links",
        "base_url",
        "reject_reason",
    )
    return _write(parsed.select(*columns), "page_id", output_folder)


def _write(parsed: DataFrame, key_col: str, output_folder: str) -> QuarantineResult:
    accepted, rejected = write_with_quarantine(parsed, output_folder, "pages")
    return QuarantineResult(
        accepted.drop("base_url"),
        rejected.selectExpr(key_col, "base_url AS url", "reject_reason"),
    )
