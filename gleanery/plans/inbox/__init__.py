"""File inbox jobs: downloads, scans, recordings, notes and their model responses."""

from gleanery.plans.inbox.downloads import (
    binary_glob_scan,
    combine_csv_files,
    csv_typed_scan,
    infer_csv_table,
)
from gleanery.plans.inbox.landing import csv_raw_landing, download_files
from gleanery.plans.inbox.pdf_pages import pdf_page_names, pdf_page_split
from gleanery.plans.inbox.recognition import (
    recording_transcription,
    scan_text_recognition,
)
from gleanery.plans.inbox.scans import ocr_page_text, ocr_text_export
from gleanery.plans.inbox.summaries import (
    document_summary_job,
    model_response_text,
    summary_requests,
    transcript_export,
)

__all__ = [
    "binary_glob_scan",
    "combine_csv_files",
    "csv_raw_landing",
    "csv_typed_scan",
    "document_summary_job",
    "download_files",
    "infer_csv_table",
    "model_response_text",
    "ocr_page_text",
    "ocr_text_export",
    "pdf_page_names",
    "pdf_page_split",
    "recording_transcription",
    "scan_text_recognition",
    "summary_requests",
    "transcript_export",
]
