"""Fetched responses and archive files: parsing, normalization, rejects and checks.

Bodies and file contents are parsed once, JVM-side, into VARIANT.  Per-row
work (parsing, exploding, normalizing) runs before any de-duplication, so
only the narrow normalized rows are shuffled to drop repeated copies; the
raw JSON text never crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions import expressions as X
from skyfare.functions.offers import array_length, distinct_count, kept_count, staged_offers
from skyfare.schemas import NORMALIZED_COLUMNS
from skyfare.sources.tables import spread

REQUEST_FIELDS = ["origin", "destination", "departure_date", "adults", "cabin", "currency", "non_stop",
                  "max_offers"]
RESPONSE_META = ["response_id", "run_id", "run_started_at", "request_seq", *REQUEST_FIELDS, "fetched_at",
                 "status_code", "error"]


# The parser stops behind the first value.  As the first item of an array, a
# text that goes on behind its value keeps this mark from being the second.
END_MARK = "end of text"


def parse_json(df: DataFrame, text_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: ``text_col`` as VARIANT, NULL unless the whole text is one JSON value."""
    marked = F.concat(F.lit("["), F.col(text_col), F.lit(f', "{END_MARK}"]'))
    items = df.select("*", F.try_parse_json(marked).alias("__items"))
    whole = F.try_variant_get("__items", "$[1]", "string") == END_MARK
    return items.select("*", F.when(whole, F.try_variant_get("__items", "$[0]", "variant")).alias(out_col)).drop("__items")


# --------------------------------------------------------------- responses

def with_document(fetch_responses: DataFrame) -> DataFrame:
    """Responses with their parsed body as ``doc``; those that have it already are left as they are.

    Bodies are parsed after the rows are spread over the cluster.  A job that
    reads responses several times stores them in this form first.
    """
    if "doc" in fetch_responses.columns:
        return fetch_responses
    return parse_json(spread(fetch_responses), "body", "doc")


def parsed_responses(fetch_responses: DataFrame) -> DataFrame:
    """Every response row with its parsed body: ``doc``, ``readable``, ``data`` and ``returned``.

    A body is readable when the status is 200 and the body is valid JSON;
    ``data`` is the body's ``data`` member when it is an array (else NULL)
    and ``returned`` its length, 0 when absent.
    """
    parsed = with_document(fetch_responses)
    with_data = parsed.select("*", F.try_variant_get("doc", "$.data", "array<variant>").alias("data"))
    return with_data.select(
        "*", F.coalesce((F.col("status_code") == 200) & F.col("doc").isNotNull(), F.lit(False)).alias("readable"),
        F.coalesce(array_length(F.col("data")), F.lit(0)).cast("int").alias("returned"))


def response_outcomes(fetch_responses: DataFrame) -> DataFrame:
    """One row per response_id: request fields, readability, offers returned and kept.

    Copies of a response are identical, so the per-row results are computed
    first and only these small columns are de-duplicated.
    """
    p = parsed_responses(fetch_responses)
    outcome = (F.when(F.col("status_code").isNull(), "no_answer")
               .when(F.col("status_code") != 200, F.concat(F.lit("http_"), F.col("status_code").cast("string")))
               .when(~F.col("readable"), "unreadable")
               .when(F.col("returned") > 0, "ok")
               .otherwise("empty"))
    return (p.select(*RESPONSE_META, "readable", "returned", outcome.alias("outcome"),
                     F.coalesce(kept_count(F.col("data")), F.lit(0)).cast("int").alias("kept"),
                     F.coalesce(distinct_count(F.col("data")), F.lit(0)).cast("int").alias("distinct_offers"))
            .dropDuplicates(["response_id"]))


def response_offers(fetch_responses: DataFrame, with_json: bool = False, dedupe: bool = True) -> DataFrame:
    """One row per element of each readable body's data array, normalized, with its verdict.

    Columns: response_id, offer_pos, run_id, run_started_at, request_seq,
    the request fields (its currency as ``search_currency``), the normalized fields, ``collected_at`` (the run's
    start), ``reason`` (NULL when kept), ``connections`` and, when asked,
    ``offer_json``.  Repeated response rows count once unless ``dedupe`` is
    False, for callers that remove the copies themselves.
    """
    ok = with_document(fetch_responses.filter(F.col("status_code") == 200))
    data = F.try_variant_get("doc", "$.data", "array<variant>")
    exploded = ok.select(*[c for c in RESPONSE_META if c not in ("status_code", "error")],
                         F.posexplode(data).alias("offer_pos", "o"))
    staged, offer = staged_offers(exploded)
    cols = [F.col("offer_pos").cast("int").alias("offer_pos")]
    cols += [v.alias(k) for k, v in offer.fields().items()]
    cols += [F.col("run_started_at").alias("collected_at"), offer.reason().alias("reason"),
             offer.connections().alias("connections")]
    if with_json:
        cols.append(F.when(offer.reason().isNotNull(), F.to_json("o")).alias("offer_json"))
    keep = ["response_id", "run_id", "run_started_at", "request_seq",
            *[F.col(c).alias("search_currency") if c == "currency" else c for c in REQUEST_FIELDS]]
    out = staged.select(*keep, *cols)
    return out.dropDuplicates(["response_id", "offer_pos"]) if dedupe else out


def normalize_offers(fetch_responses: DataFrame) -> DataFrame:
    """Kept offers of every readable response, flattened to the eleven fare fields."""
    return (response_offers(fetch_responses).filter(F.col("reason").isNull())
            .select("response_id", "offer_pos", *NORMALIZED_COLUMNS))


def offer_rejects(fetch_responses: DataFrame) -> DataFrame:
    """Dropped offers with their reason, plus one row per unreadable 200 body."""
    dropped = (response_offers(fetch_responses, with_json=True).filter(F.col("reason").isNotNull())
               .select("response_id", "offer_pos", "offer_json", "reason"))
    unreadable = (response_outcomes(fetch_responses)
                  .filter((F.col("status_code") == 200) & ~F.col("readable"))
                  .select("response_id", F.lit(-1).alias("offer_pos"), F.lit(None).cast("string").alias("offer_json"),
                          F.lit("unreadable_body").alias("reason")))
    return dropped.unionByName(unreadable)


def offers_per_request(fetch_responses: DataFrame) -> DataFrame:
    """Per readable response: offers returned, kept and repeated, and whether the limit was filled."""
    r = response_outcomes(fetch_responses).filter("readable")
    return r.select("response_id", "run_id", "request_seq", "returned", "kept",
                    (F.col("returned") - F.col("distinct_offers")).cast("int").alias("repeated"),
                    (F.col("returned") >= F.col("max_offers")).alias("at_limit"))


def response_error_summary(fetch_responses: DataFrame) -> DataFrame:
    """Per run and outcome: responses, first request_seq and last fetch time."""
    return (response_outcomes(fetch_responses).groupBy("run_id", "outcome")
            .agg(F.count(F.lit(1)).alias("responses"), F.min("request_seq").alias("first_seq"),
                 F.max("fetched_at").alias("last_fetched_at")))


def layover_airports(fetch_responses: DataFrame) -> DataFrame:
    """Connection airports of kept offers per requested route, with their share of its kept offers."""
    kept = response_offers(fetch_responses).filter(F.col("reason").isNull()) \
        .select("origin", "destination", "connections")
    totals = kept.groupBy("origin", "destination").agg(F.count(F.lit(1)).alias("route_offers"))
    per_airport = (kept.select("origin", "destination", F.explode("connections").alias("airport"))
                   .groupBy("origin", "destination", "airport").agg(F.count(F.lit(1)).alias("offers")))
    return (per_airport.join(totals, ["origin", "destination"])
            .select("origin", "destination", "airport", "offers",
                    (F.col("offers") / F.col("route_offers")).cast("double").alias("share")))


def archive_records(fetch_responses: DataFrame) -> DataFrame:
    """Successful non-empty responses as archive records: name, offer count, request and data array.

    ``offers`` holds the data array as JSON text, ready to be written.
    """
    p = parsed_responses(fetch_responses.filter(F.col("status_code") == 200))
    name = X.archive_file_name("origin", "destination", "departure_date", "fetched_at")
    return (p.select("readable", "response_id", name.alias("file_name"), F.col("returned").alias("offer_count"),
                     "run_id", "request_seq", "run_started_at", "fetched_at", *REQUEST_FIELDS,
                     F.to_json(F.try_variant_get("doc", "$.data", "variant")).alias("offers"))
            .dropDuplicates(["response_id"])
            .filter(F.col("readable") & (F.col("offer_count") > 0))
            .drop("readable"))


def archive_record_offers(records: DataFrame) -> DataFrame:
    """Re-normalize archived responses (as written by the archive job) without fetching.

    The archive keeps each response's whole request and run start, so the
    replayed rows carry the same ``collected_at`` as a direct load.
    """
    exploded = spread(records).select(
        "response_id", "run_started_at",
        F.posexplode(F.try_variant_get(F.try_parse_json("offers"), "$", "array<variant>")).alias("offer_pos", "o"))
    staged, offer = staged_offers(exploded)
    return (staged.filter(offer.kept())
            .select("response_id", F.col("offer_pos").cast("int").alias("offer_pos"),
                    *[v.alias(k) for k, v in offer.fields().items()], F.col("run_started_at").alias("collected_at"))
            .dropDuplicates(["response_id", "offer_pos"]))


# ---------------------------------------------------------------- archives

def archive_files(raw_offer_files: DataFrame) -> DataFrame:
    """Archive rows whose name ends in ``.json`` (so ``.json.tmp`` uploads are skipped)."""
    return raw_offer_files.filter(F.col("file_name").endswith(".json"))


def archive_arrays(files: DataFrame) -> DataFrame:
    """Each file row with ``arr``: its content as an ``array<variant>``, NULL unless a JSON array."""
    return parse_json(spread(files), "content", "doc").withColumn(
        "arr", F.try_variant_get("doc", "$", "array<variant>")).drop("doc")


def raw_archive_scan(raw_offer_files: DataFrame) -> DataFrame:
    """One row per array element of each archive file; one marker row per unreadable file."""
    arrays = archive_arrays(archive_files(raw_offer_files))
    element = F.struct(F.lit(-1).alias("offer_pos"), F.lit(None).cast("string").alias("offer_json"),
                       F.lit(False).alias("is_object"))
    elements = F.when(F.col("arr").isNull(), F.array(element)).otherwise(F.transform("arr", lambda x, i: F.struct(
        i.alias("offer_pos"), F.coalesce(F.to_json(x), F.lit("null")).alias("offer_json"),
        F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False)).alias("is_object"))))
    return (arrays.select("file_name", F.explode(elements).alias("e"))
            .select("file_name", F.col("e.offer_pos").cast("int").alias("offer_pos"), "e.offer_json", "e.is_object")
            .dropDuplicates(["file_name", "offer_pos"]))


def archive_offers(files: DataFrame, collected_at) -> DataFrame:
    """Normalized elements of readable archive files, with the request read from the file name."""
    named = archive_arrays(files)
    for k, v in X.parse_archive_file_name("file_name").items():
        named = named.withColumn(k, v)
    exploded = named.select("file_name", "request_origin", "request_destination", "departure_date", "fetched_at",
                            F.posexplode("arr").alias("offer_pos", "o"))
    staged, offer = staged_offers(exploded)
    stamp = collected_at if collected_at is not None else F.col("fetched_at")
    return staged.select(
        "file_name", F.col("offer_pos").cast("int"), "request_origin", "request_destination", "departure_date",
        *[v.alias(k) for k, v in offer.fields().items()], stamp.alias("collected_at"),
        offer.reason().alias("reason"))


def replay_archive(raw_offer_files: DataFrame) -> DataFrame:
    """Kept offers of every archive file, stamped with the fetch time from the file name."""
    rows = archive_offers(archive_files(raw_offer_files), None).filter(F.col("reason").isNull())
    return rows.drop("reason").dropDuplicates(["file_name", "offer_pos"])


def replay_latest_file(raw_offer_files: DataFrame, collected_at: str = "2026-04-05 00:00:00") -> DataFrame:
    """Kept offers of the archive file whose name sorts last, with the kept count and a 3-row preview.

    The chosen file holds one response, so the ranking runs over a bounded
    set of rows.
    """
    files = archive_files(raw_offer_files)
    latest = files.filter(F.col("file_name") == files.agg(F.max("file_name")).scalar()).dropDuplicates(["file_name"])
    rows = (archive_offers(latest, F.lit(str(collected_at)).cast("timestamp_ntz"))
            .filter(F.col("reason").isNull())
            .select("file_name", "offer_pos", *NORMALIZED_COLUMNS))
    w = Window.partitionBy("file_name")
    return (rows.withColumn("kept", F.count(F.lit(1)).over(w))
            .withColumn("preview", F.row_number().over(w.orderBy("offer_pos")) <= 3))


def archive_integrity(raw_offer_files: DataFrame) -> DataFrame:
    """Per distinct file name: copies, naming checks, readability, elements and kept offers."""
    arrays = archive_arrays(raw_offer_files)
    strict = F.col("file_name").rlike(X.STRICT_FILE_NAME_PATTERN)
    parts = X.parse_archive_file_name("file_name")
    name_ok = strict & parts["departure_date"].isNotNull() & parts["fetched_at"].isNotNull()
    per_row = arrays.select(
        "file_name",
        F.col("file_name").endswith(".json").alias("is_json_name"),
        F.coalesce(name_ok, F.lit(False)).alias("name_ok"),
        F.col("arr").isNotNull().alias("readable"),
        array_length(F.col("arr")).cast("int").alias("elements"),
        kept_count(F.col("arr")).cast("int").alias("kept"))
    return (per_row.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("copies"), F.first("is_json_name").alias("is_json_name"),
                 F.first("name_ok").alias("name_ok"), F.first("readable").alias("readable"),
                 F.first("elements").alias("elements"), F.first("kept").alias("kept"))
            .select("file_name", "copies", "is_json_name", "name_ok", "readable", "elements", "kept"))
