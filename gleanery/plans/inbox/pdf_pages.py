"""Split PDFs into one file per page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.paths import page_folder, page_path
from gleanery.operators.pdf import split_pages
from gleanery.sources.files import read_inbox, write_files
from gleanery.sources.sinks import write_table
from gleanery.sources.workspace import new_scratch_path


def pdf_page_names(spark: SparkSession, source: str) -> DataFrame:
    """Return the output folder and path of each PDF page, based on the PDF's page count."""
    path = F.col("file_path")
    pdfs = read_inbox(spark, source, ending=".pdf").filter(F.col("page_count") > 0)
    pages = pdfs.withColumn(
        "page_no", F.explode(F.sequence(F.lit(0), F.col("page_count") - 1))
    )
    return pages.select(
        "file_id",
        "page_no",
        page_folder(path).alias("folder"),
        page_path(path, F.col("page_no")).alias("page_path"),
    )


def pdf_page_split(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write each PDF page to a separate file, in a folder named after the document.

    Files are written under `pages` and listed in `manifest` with their size and hash. A PDF whose
    pages cannot all be extracted (e.g. it is corrupt or encrypted) goes to `quarantine` instead.
    """
    output = output or new_scratch_path(spark, "pdf_page_split")
    path = F.col("file_path")
    pdfs = read_inbox(spark, source, ending=".pdf")
    pages = split_pages(pdfs).join(pdfs.select("file_id", path), "file_id")
    page_files = pages.withColumn("page_path", page_path(path, F.col("page_no"))).drop(
        path
    )
    write_results = write_files(page_files, f"{output}/pages", "page_path", "content")
    manifest = write_table(write_results, f"{output}/manifest")
    failed_pdfs = pdfs.select("file_id", path).join(manifest, "file_id", "left_anti")
    write_table(
        failed_pdfs.withColumn("reason", F.lit("pages_not_found")),
        f"{output}/quarantine",
    )
    return manifest
