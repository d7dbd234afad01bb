"""Build request URLs and resolve root-relative links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gleanery.functions.text import concat_parts, non_empty


def form_encode(text: Column) -> Column:
    """Percent-encode everything except ASCII letters, digits and `_.-~`, encoding spaces as `+`."""
    encoded = F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def build_request_url(endpoint: Column, params: Column) -> Column:
    """Append name/value structs as a query string, in array order, skipping pairs with nulls."""

    def encode_param(param: Column) -> Column:
        return F.concat(
            form_encode(param["name"]), F.lit("="), form_encode(param["value"])
        )

    query = non_empty(F.array_join(F.transform(params, encode_param), "&"))
    separator = F.when(endpoint.contains("?"), "&").otherwise("?")
    return concat_parts(endpoint, F.concat(separator, query))


def origin_of(url: Column) -> Column:
    """Extract the origin, up to the first `/`, `?` or `#` after `://`; null if `://` is missing."""
    return F.get(F.regexp_extract_all(url, F.lit(r"(?s)\A.*?://[^/?#]*"), 0), 0)


def absolute_url(origin: Column, href: Column) -> Column:
    """Prepend the origin to links that start with `/`, leaving other links unchanged."""
    return F.when(href.startswith("/"), F.concat(origin, href)).otherwise(href)
