"""Split PDFs into single-page documents using joins.

A PDF is a set of numbered objects that reference each other. With one row per object, finding the
pages and their dependencies is a graph traversal, and a long document is distributed across many
tasks. Objects are copied verbatim, and encrypted files produce no pages.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleanery.operators.partitioning import get_task_count
from gleanery.sources.workspace import stage

# This charset maps bytes to characters one to one, so string lengths are byte counts.
_BYTE_ENCODING = "ISO-8859-1"

# Patterns for parsing PDFs: objects, their streams and references, and page tree node entries.
_ENCRYPTED = r"/Encrypt\s*(?:<<|\d+\s+\d+\s+R)"
_STREAM = r"\bstream\r?\n"
_OBJECT = (
    r"(?s)(?<!\d)\d{1,9}\s+\d{1,5}\s+obj\b.*?(?:" + _STREAM + r".*?endstream\s*)?endobj"
)
_OBJECT_REF = r"(?<![\w.])(\d{1,9})\s+\d+\s+R\b"
_KIDS = r"/Kids\s*\[([^\]]*)\]"
_COUNT = r"/Count\s+(\d+(?:\s+\d+\s+R)?)"

# Templates for writing PDFs: the header, the trailer, and one cross-reference (xref) entry.
_HEADER = "%PDF-1.7\n"
_TRAILER = "xref\n0 1\n0000000000 65535 f \n%strailer\n<</Size %d/Root %s>>\nstartxref\n%d\n%%%%EOF\n"
_OFFSET_ENTRY = "%d 1\n%010d %05d n \n"

_OBJECT_KEY = ["file_id", "number"]
_PAGE_KEY = ["file_id", "page_no"]


def split_pages(files: DataFrame) -> DataFrame:
    """Split each PDF in `content` into rows of `file_id`, `page_no` and single-page `content`.

    A file produces all of its pages or none. The number of pages found must match `page_count`
    or, if that is null, the count declared by the root of the page tree.
    """
    objects = stage(_with_object_refs(_parse_objects(files)))
    all_pages = _walk_page_tree(objects).join(
        files.select("file_id", "page_count"), "file_id"
    )
    pages = all_pages.filter(
        F.col("n_found") == F.coalesce("page_count", F.get("branch.declared", 1))
    )
    # Keep each page's ancestors in the page tree to preserve its inherited attributes.
    nodes = pages.select("*", F.posexplode("branch.number").alias("depth", "number"))
    child_ref = F.get("branch.link", F.col("depth") + 1).alias("only_kid")
    page_objects = _with_referenced_objects(
        nodes.select(*_PAGE_KEY, "number", child_ref), objects
    )
    return _assemble_page_pdfs(page_objects.join(objects, _OBJECT_KEY))


def _extract_object_refs(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_OBJECT_REF), 1).cast("array<int>")


def _parse_objects(files: DataFrame) -> DataFrame:
    """Return the `text` of each object's latest definition and flag the document root."""
    pdf_text = F.col("whole")
    texts = F.posexplode(F.regexp_extract_all(pdf_text, F.lit(_OBJECT), 0)).alias(
        "pos", "text"
    )
    raw_objects = (
        files.withColumn("whole", F.decode("content", _BYTE_ENCODING))
        .filter(pdf_text.contains("%%EOF") & ~pdf_text.rlike(_ENCRYPTED))
        .withColumn(
            "root",
            F.get(_extract_object_refs(F.substring_index(pdf_text, "/Root", -1)), 0),
        )
        .select("file_id", "root", texts)
    )
    return (
        _unpack_object_streams(raw_objects)
        .withColumn("number", F.regexp_extract("text", r"\d+", 0).try_cast("int"))
        .groupBy(*_OBJECT_KEY, (F.col("number") == F.col("root")).alias("is_root"))
        .agg(F.max_by("text", "pos").alias("text"))
    )


def _unpack_object_streams(objects: DataFrame) -> DataFrame:
    """Replace each compressed object stream with the objects it contains.

    An object stream starts with (object number, offset) pairs. Offsets are relative to `/First`.
    """
    text = F.col("text")
    payload = F.col("packed")
    index = F.col("index")
    dictionary, data = (F.get(F.split(text, _STREAM, 2), part) for part in (0, 1))
    compressed = F.when(dictionary.contains("/ObjStm"), F.encode(data, _BYTE_ENCODING))
    header = F.regexp_extract_all(F.left(payload, "first"), F.lit(r"\d+"), 0).try_cast(
        "array<int>"
    )

    def extract_object(i: Column) -> Column:
        start = F.get(index, i)
        end = F.coalesce(F.get(index, i + 2), F.length(payload))
        body = F.substr(payload, F.try_add("first", start) + 1, end - start)
        return F.format_string("%d 0 obj\n%s\nendobj", F.get(index, i - 1), body)

    unpacked = F.transform(
        F.sequence(F.lit(1), F.array_size(index) - 1, F.lit(2)), extract_object
    )
    texts = F.when(F.array_size(index) > 1, unpacked).otherwise(F.array(text))
    return (
        objects.withColumn(
            "packed",
            F.decode(F.arrow_udf(_inflate, "binary")(compressed), _BYTE_ENCODING),
        )
        .withColumn(
            "first", F.regexp_extract(dictionary, r"/First\s+(\d+)", 1).try_cast("int")
        )
        .withColumn("index", header)
        .withColumn("text", F.explode(texts))
        .select(*objects.columns)
    )


def _inflate(streams: pa.Array) -> pa.Array:
    def try_decompress(data: bytes | None) -> bytes | None:
        try:
            return data and zlib.decompress(data)
        except zlib.error:
            return None

    return pa.array(map(try_decompress, streams.to_pylist()), pa.binary())


def _with_object_refs(objects: DataFrame) -> DataFrame:
    """Move each tree node's child references to `kids` and list other references in `uses`."""
    text, is_root = F.col("text"), F.col("is_root")
    dictionary = F.split(text, _STREAM, 2)[0]
    is_tree_node = dictionary.rlike(r"/Type\s*/Pages\b")
    tree_root_ref = F.regexp_extract(text, rf"/Pages\s+{_OBJECT_REF}", 0)
    child_refs = F.when(is_root, tree_root_ref).when(
        is_tree_node, F.regexp_extract(text, _KIDS, 1)
    )
    node_template = F.regexp_replace(
        F.regexp_replace(text, _KIDS, "/Kids[]"), _COUNT, "/Count 1"
    )
    return (
        objects.withColumn("kids", _extract_object_refs(child_refs))
        .withColumn("is_page", dictionary.rlike(r"/Type\s*/Page\b"))
        .withColumn("declared", F.regexp_extract(text, _COUNT, 1).try_cast("int"))
        .withColumn("text", F.when(is_tree_node, node_template).otherwise(text))
        .withColumn("uses", F.when(~is_root, _extract_object_refs(dictionary)))
        .withColumn("generation", F.regexp_extract(text, r"\s(\d+)", 1).cast("int"))
        .withColumn("link", F.format_string("%d %d R", "number", "generation"))
    )


def _walk_page_tree(objects: DataFrame) -> DataFrame:
    """Return each page's `page_no` and `branch`, the path of objects from the root to the page."""
    path_entry = F.struct("nth", "number", "link", "declared")
    columns = ["file_id", "kids", "is_page", "branch"]
    roots = objects.filter("is_root").withColumn("nth", F.lit(0))
    level = roots.withColumn("branch", F.array(path_entry)).select(*columns)
    pages = level.filter("is_page")
    while not level.filter(F.array_size("kids") > 0).isEmpty():
        child_refs = level.select(
            "file_id", "branch", F.posexplode("kids").alias("nth", "number")
        )
        acyclic_refs = child_refs.filter(
            ~F.array_contains("branch.number", F.col("number"))
        )
        children = acyclic_refs.join(objects, _OBJECT_KEY)
        level = stage(
            children.withColumn("branch", F.array_append("branch", path_entry)).select(
                *columns
            )
        )
        pages = pages.unionByName(level.filter("is_page"))
    page_no = F.row_number().over(Window.partitionBy("file_id").orderBy("branch")) - 1
    n_found = F.count("*").over(Window.partitionBy("file_id")).alias("n_found")
    return pages.select("file_id", page_no.alias("page_no"), "branch", n_found)


def _with_referenced_objects(page_objects: DataFrame, objects: DataFrame) -> DataFrame:
    """Add each page's transitively referenced objects, excluding other page tree nodes."""
    resources = objects.filter(F.col("kids").isNull() & ~F.col("is_page"))
    edges = objects.selectExpr(
        "file_id", "number AS used_by", "explode(uses) AS number"
    )
    edges = stage(edges.join(resources, _OBJECT_KEY, "left_semi"))
    page_objects = frontier = stage(page_objects)
    while not frontier.isEmpty():
        refs = frontier.withColumnRenamed("number", "used_by").join(
            edges, ["file_id", "used_by"]
        )
        keys = [*_PAGE_KEY, "number"]
        frontier = stage(refs.select(*keys).subtract(page_objects.select(*keys)))
        page_objects = page_objects.unionByName(frontier, allowMissingColumns=True)
    return page_objects


def _assemble_page_pdfs(page_objects: DataFrame) -> DataFrame:
    """Build one PDF per page by concatenating its objects and appending the xref table."""
    kids_entry = F.concat(F.lit("/Kids["), "only_kid", F.lit("]"))
    text_with_child = F.replace("text", F.lit("/Kids[]"), kids_entry)
    running_window = Window.partitionBy(*_PAGE_KEY).orderBy("number")
    offset = F.col("end") - F.length("text")
    sorted_objects = F.sort_array(F.collect_list(F.struct("number", "text", "entry")))
    root_ref = F.max(F.when(F.col("is_root"), F.col("link")))
    xref_entries = F.array_join(sorted_objects["entry"], "")
    trailer = F.format_string(
        _TRAILER, xref_entries, F.max("number") + 1, root_ref, F.max("end")
    )
    content = F.concat(
        F.lit(_HEADER), F.array_join(sorted_objects["text"], ""), trailer
    )
    return (
        page_objects.withColumn(
            "text", F.concat(F.coalesce(text_with_child, "text"), F.lit("\n"))
        )
        .repartition(get_task_count(page_objects.sparkSession), *_PAGE_KEY)
        .withColumn("end", len(_HEADER) + F.sum(F.length("text")).over(running_window))
        .withColumn(
            "entry", F.format_string(_OFFSET_ENTRY, "number", offset, "generation")
        )
        .groupBy(*_PAGE_KEY)
        .agg(F.encode(content, _BYTE_ENCODING).alias("content"))
    )
