"""Extract the text of scanned PDFs and images from their stored OCR responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.json import STRING, parse_document, records_at, value_at
from gleanery.functions.paths import has_suffix, with_extension
from gleanery.operators.nesting import unnest
from gleanery.operators.partitioning import get_task_count
from gleanery.operators.ranking import first_per_key
from gleanery.sources.files import read_inbox, write_files
from gleanery.sources.sinks import write_table
from gleanery.sources.workspace import new_scratch_path, stage

SCAN_EXTENSIONS = (".pdf", ".png", ".jpg")
# JSON paths to a page's text and to the page array in a PDF's response.
PAGE_TEXT = "full_text_annotation.text"
PDF_PAGES = "$.responses[0].responses"


def extract_page_texts(path: Column, document: Column) -> Column:
    """Extract each page's text (null if missing) from a parsed response. An image is one page."""
    pdf_pages = records_at(document, PDF_PAGES, {"text": (PAGE_TEXT, STRING)})["text"]
    image_page = F.array(value_at(document, f"$.{PAGE_TEXT}", STRING))
    pages = F.when(path.endswith(".pdf"), pdf_pages).when(
        document.isNotNull(), image_page
    )
    return F.coalesce(pages, F.array())


def concat_page_texts(pages: Column) -> Column:
    """Join the non-null page texts with newlines, or return null if there are none."""
    return F.when(F.array_size(F.array_compact(pages)) > 0, F.array_join(pages, "\n"))


def with_pages(files: DataFrame) -> DataFrame:
    """Filter `files` to scans and add the parsed response (`document`) and page texts (`pages`)."""
    path = F.col("file_path")
    scans = files.filter(has_suffix(path, *SCAN_EXTENSIONS))
    parsed = scans.withColumn("document", parse_document(F.col("response")))
    return parsed.withColumn("pages", extract_page_texts(path, F.col("document")))


def document_texts(files: DataFrame, *columns: str) -> DataFrame:
    """Return one row per scan with its page counts, newline-joined text and the given columns."""
    return with_pages(files).select(
        "file_id",
        "file_path",
        F.array_size("pages").alias("n_pages"),
        F.array_size(F.array_compact("pages")).alias("n_text_pages"),
        concat_page_texts(F.col("pages")).alias("text"),
        *columns,
    )


def ocr_page_text(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per page in each scan's OCR response. Blank or failed pages have null text."""
    scans = with_pages(read_inbox(spark, source))
    return unnest(scans.select("file_id", "pages"), "pages", "page_no", "text")


def ocr_text_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the text of each scan's first page to `output/<path>.txt` under the output folder.

    If several scans map to the same path, the one with the lowest id is written. `manifest` lists
    the exported files, and `quarantine` lists the scans with no text to export, with the reason.
    """
    output = output or new_scratch_path(spark, "ocr_text_export")
    text = F.get("pages", 0)
    output_path = F.concat(F.lit("output/"), with_extension(F.col("file_path"), ".txt"))
    reason = (
        F.when(F.col("response").isNull(), "no_response")
        .when(F.col("document").isNull(), "bad_json")
        .when(text.isNull(), "no_text")
    )
    scans = stage(
        with_pages(read_inbox(spark, source)).select(
            "file_id",
            "file_path",
            F.when(text.isNotNull(), output_path).alias("output_path"),
            text.alias("text"),
            reason.alias("reason"),
        )
    )
    exports = scans.select("file_id", "output_path", "text")
    write_table(export_texts(exports, output), f"{output}/manifest")
    rejected = scans.select("file_id", "file_path", "reason").dropna(subset="reason")
    write_table(rejected, f"{output}/quarantine")
    return exports


def export_texts(texts: DataFrame, root: str) -> DataFrame:
    """Write the `text` with the lowest `file_id` per `output_path` and return the write results."""
    deduplicated = first_per_key(
        texts.dropna(subset="text"), ["output_path"], ["file_id"]
    )
    # Per-file overhead dominates for small files, so spread the writes across all cores.
    repartitioned = deduplicated.repartition(
        get_task_count(texts.sparkSession), "output_path"
    )
    return write_files(repartitioned, root, "output_path", "text")
