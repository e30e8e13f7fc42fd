"""Give the not-modified revisits of a web archive the content that they stand for.

When a server answers "304 Not Modified", a crawler writes a WARC ``revisit`` record with headers
but no payload. The payload is that of the latest earlier full response for the same URL, provided
that their validators agree.

The as-of join runs over headers alone and cuts a much-visited URL into ranges of time. Payloads
are shuffled once, to meet the revisits that point at them. All of it is built-in functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.corpus import let, null_to_empty
from tripmart.operators.joins import join_spread
from tripmart.operators.ordering import max_before, with_running
from tripmart.session import materialize

# The fields that a 304 response carries to update a stored one (RFC 9110, section 15.4.5).
PERMITTED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

_BLANK_LINE = "\r\n\r\n"
_URL_PATTERN = r"(?s)^<?([^:/?#]+)://(?:[^/?#]*@)?([^/?#>]*)([^?#>]*)(?:\?([^#>]*))?"
_TRACKING_PARAM_PATTERN = "^(utm_[a-z]+|fbclid|gclid)(=|$)"


def parse_records(records: DataFrame) -> DataFrame:
    """Take apart each ``record``: one whole WARC record, uncompressed, as bytes or text.

    The columns are record_id, warc_type, target_uri, captured_at, profile, truncated, the HTTP
    ``status`` and ``headers`` (name in lower case and value, in order), and the ``payload`` bytes.
    What a record lacks or garbles is null. It is ``truncated`` if it says so or if it is shorter
    than its Content-Length. Other columns are ignored.
    """
    record = F.col("record")
    warc_head = records.select(record.cast("binary")).select(
        record, _extract_header_block(record).alias("head")
    )
    declared = _extract_warc_field("Content-Length").try_cast("int")
    block = F.substring(
        record, F.octet_length("head") + 5, F.coalesce(declared, F.length(record))
    )
    http_head = F.make_valid_utf8("http_head")
    return (
        warc_head.select(F.make_valid_utf8("head").alias("head"), block.alias("block"))
        .withColumn("http_head", _extract_header_block(F.col("block")))
        .select(
            _extract_warc_field("WARC-Record-ID").alias("record_id"),
            F.lower(_extract_warc_field("WARC-Type")).alias("warc_type"),
            _extract_warc_field("WARC-Target-URI").alias("target_uri"),
            _extract_warc_field("WARC-Date").try_cast("timestamp").alias("captured_at"),
            _extract_warc_field("WARC-Profile").alias("profile"),
            (
                _extract_warc_field("WARC-Truncated").isNotNull()
                | (F.length("block") < declared).eqNullSafe(True)
            ).alias("truncated"),
            F.regexp_extract(http_head, r"^HTTP/\S+ (\d{3})", 1)
            .try_cast("int")
            .alias("status"),
            _parse_http_headers(http_head).alias("headers"),
            F.expr("substring(block, octet_length(http_head) + 5)").alias("payload"),
        )
    )


def canonicalize_url(url: Column | str) -> Column:
    """One spelling for the URLs of a resource; null if ``url`` is not an absolute URL.

    Scheme and host are lower-cased. The login, a default port, the fragment and tracking
    parameters go, the other parameters are sorted, and an empty path is ``/``.
    """
    scheme, host, path, query = (
        F.regexp_extract(F.trim(url), _URL_PATTERN, part) for part in (1, 2, 3, 4)
    )
    origin = F.lower(F.concat(scheme, F.lit("://"), host))
    origin = F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    parameters = F.filter(
        F.split(query, "&"),
        lambda one: (one != "") & ~one.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    address = F.concat(origin, F.when(path == "", "/").otherwise(path))
    return F.when(host != "", F.concat_ws("?", address, query))


def resolve_revisits(
    captures: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """One row per server-not-modified revisit in ``captures``, as :func:`parse_records` gives them.

    Its original is the latest whole response with status 200 that was captured strictly earlier
    under the same :func:`canonical_url`; among responses of one instant, the greatest record id.
    If both have an ETag, these must be equal but for the weak mark; otherwise Last-Modified must.

    The columns are record_id, url, captured_at, outcome, original_id, original_captured_at, headers
    and payload. The ``outcome`` is ``resolved``, ``validator_mismatch``, ``no_validator`` if they
    share none, or ``no_earlier_response``, which includes a null URL or time. Only a resolved row
    has a payload and headers: the original's, with the revisit's ``permitted_headers`` in place of
    those of the same name. A repeated revisit repeats its row, a repeated response counts once,
    null ids pass through, and other columns are ignored. ``captures`` is read twice.
    """
    is_revisit = F.expr(
        "warc_type = 'revisit' AND profile LIKE '%/server-not-modified'"
    )
    is_full = F.expr(
        "warc_type = 'response' AND status = 200 AND NOT truncated <=> true"
    )
    # Copies of a response share this number, which only has to tell apart those of one URL.
    identity = F.xxhash64("captured_at", "record_id", "headers").alias("identity")
    version = F.struct("captured_at", "record_id", identity)
    captures = captures.withColumn("url", canonicalize_url("target_uri"))

    timeline = materialize(
        captures.select(
            "record_id",
            "url",
            "captured_at",
            is_revisit.eqNullSafe(True).alias("is_revisit"),
            F.when(is_revisit, F.col("headers")).alias("fresh"),
            F.when(is_full & F.col("captured_at").isNotNull(), version).alias(
                "version"
            ),
        )
    ).filter("is_revisit OR version IS NOT NULL AND url IS NOT NULL")
    # At the same instant, a revisit comes before a response and so does not see it.
    order = ["captured_at", F.desc("is_revisit")]
    revisits = with_running(timeline, ["url"], order, latest=max_before("version"))
    revisits = materialize(
        revisits.filter("is_revisit").select(
            "record_id", "url", "captured_at", "fresh", "latest", "latest.identity"
        )
    )
    # A filter would be pushed below the parsing and repeat it, and a key that can be null implies
    # one. So the other records fold into one group, which no revisit names.
    originals = (
        captures.select(
            null_to_empty(F.when(is_full, F.col("url"))).alias("url"),
            F.when(is_full, identity).otherwise(0).alias("identity"),
            F.when(is_full, F.struct("payload", "headers")).alias("stored"),
        )
        .groupBy("url", "identity")
        .agg(F.max("stored").alias("stored"))
    )

    fresh = F.col("fresh")
    stored = F.col("stored.headers")
    resolved = F.col("outcome") == "resolved"
    return (
        join_spread(revisits, originals, ["url", "identity"], "left")
        .withColumn(
            "outcome", _classify_revisit(fresh, stored, F.col("stored").isNotNull())
        )
        .select(
            "record_id",
            "url",
            "captured_at",
            "outcome",
            F.col("latest.record_id").alias("original_id"),
            F.col("latest.captured_at").alias("original_captured_at"),
            F.when(resolved, _merge_headers(stored, fresh, permitted_headers)).alias(
                "headers"
            ),
            F.when(resolved, F.col("stored.payload")).alias("payload"),
        )
    )


def _extract_header_block(message: Column) -> Column:
    """The bytes before the first blank line, as a string that may not be valid UTF-8."""
    return F.substring_index(message.cast("string"), _BLANK_LINE, 1)


def _extract_warc_field(name: str) -> Column:
    value = F.regexp_extract("head", rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def _parse_http_headers(head: Column) -> Column:
    def header(line: Column) -> Column:
        name = F.lower(F.substring_index(line, ":", 1))
        value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
        return F.struct(name.alias("name"), value.alias("value"))

    lines = F.split(F.regexp_replace(head, r"\r\n[ \t]+", " "), "\r\n")
    return F.transform(
        F.filter(lines, lambda line, at: (at > 0) & line.contains(":")), header
    )


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _classify_revisit(fresh: Column, stored: Column, has_original: Column) -> Column:
    def entity_tag(headers: Column) -> Column:
        return F.regexp_replace(_get_header(headers, "etag"), "^W/", "")

    agree = F.coalesce(
        entity_tag(fresh) == entity_tag(stored),
        _get_header(fresh, "last-modified") == _get_header(stored, "last-modified"),
    )
    return let(
        agree,
        lambda agreed: F.when(~has_original, "no_earlier_response")
        .when(agreed, "resolved")
        .when(~agreed, "validator_mismatch")
        .otherwise("no_validator"),
    )


def _merge_headers(stored: Column, fresh: Column, permitted: Sequence[str]) -> Column:
    def with_updates(updates: Column) -> Column:
        kept = F.filter(
            stored, lambda old: ~F.array_contains(updates["name"], old["name"])
        )
        return F.concat(kept, updates)

    names = [name.lower() for name in permitted]
    return let(F.filter(fresh, lambda header: header["name"].isin(names)), with_updates)
