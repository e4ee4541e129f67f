"""Decoding the landing table of API responses.

The landing table holds every attempt of every request of every collection run.
A request is ``(source, resource, entity_id, item_id, page_no)``; only the newest
collection run (``snapshot_ts``) of each ``(source, resource, entity_id)`` counts and,
within it, the attempt with the highest number is the final response, so a 429 answer
is superseded by its retry and a re-delivered row changes nothing.  A final response
is usable when its status is 200 and its body is one well-formed JSON object; every
other request is a reject with reason ``http_error`` or ``bad_json``.

Plan shape: the newest run per entity is a map-side-combined aggregate (one row per
entity), applied with a semi join that adaptive execution turns into a broadcast once
its size is measured; the final attempt is a second aggregate keyed by the full request
key, so a hot entity with many items or pages spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions.json import is_json_object

ENTITY_KEY = ["source", "resource", "entity_id"]
REQUEST_KEY = ["source", "resource", "entity_id", "item_id", "page_no"]


def select_resource(responses: DataFrame, source: str, resource: str | None = None) -> DataFrame:
    """Rows of one source (and resource); the filter reaches the Parquet scan."""
    cond = F.col("source") == source
    if resource is not None:
        cond = cond & (F.col("resource") == resource)
    return responses.filter(cond)


def last_attempts(responses: DataFrame) -> DataFrame:
    """The row of the last attempt of every request of the newest run per entity.

    Applying it to its own output returns the same rows, so stored final responses can be
    merged with newly landed rows."""
    newest = responses.groupBy(*ENTITY_KEY).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    current = responses.join(newest, ENTITY_KEY + ["snapshot_ts"], "left_semi")
    rest = [c for c in responses.columns if c not in REQUEST_KEY]
    last = current.groupBy(*REQUEST_KEY).agg(F.max_by(F.struct(*rest), "attempt").alias("final"))
    return last.select(*REQUEST_KEY, *[F.col(f"final.{c}").alias(c) for c in rest])


def final_responses(responses: DataFrame) -> DataFrame:
    """One row per request of the newest run per entity, with its last attempt.

    Columns: request key, attempt, snapshot_ts, status, body, usable."""
    last = last_attempts(responses.select(*REQUEST_KEY, "attempt", "snapshot_ts", "status", "body"))
    return last.withColumn("usable", usable_condition(F.col("status"), F.col("body")))


def usable_condition(status: Column, body: Column) -> Column:
    return F.coalesce(status == 200, F.lit(False)) & is_json_object(body)


def final_by_quarter(responses: DataFrame) -> DataFrame:
    """The final requests as they stood at the end of every quarter, each stored once.

    Like ``final_responses`` for each quarter's newest run per entity, with the ``quarter`` of
    that run and ``until``, the entity's next quarter with a run (null if none): the rows hold
    from the one up to, not including, the other.  See ``standing``."""
    rows = responses.select(*REQUEST_KEY, "attempt", "snapshot_ts", "status", "body")
    quarter = F.trunc("snapshot_ts", "quarter").alias("quarter")
    runs = rows.groupBy(*ENTITY_KEY, quarter).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    following = F.lead("quarter").over(Window.partitionBy(*ENTITY_KEY).orderBy("quarter"))
    current = rows.join(runs.withColumn("until", following), ENTITY_KEY + ["snapshot_ts"])
    period, rest = ["quarter", "until"], ["attempt", "snapshot_ts", "status", "body"]
    last = current.groupBy(*REQUEST_KEY, *period).agg(F.max_by(F.struct(*rest), "attempt").alias("final"))
    last = last.select(*REQUEST_KEY, *period, *[F.col(f"final.{c}").alias(c) for c in rest])
    return last.withColumn("usable", usable_condition(F.col("status"), F.col("body")))


def standing(final: DataFrame, quarter: Column) -> DataFrame:
    """Those rows of ``final_by_quarter`` that hold at the end of ``quarter``."""
    return final.filter((F.col("quarter") <= quarter) & (F.col("until").isNull() | (F.col("until") > quarter)))


def reject_reason(status: Column) -> Column:
    return F.when(status != 200, F.lit("http_error")).otherwise(F.lit("bad_json"))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Usable final responses with their body unchanged."""
    return final_responses(responses).filter("usable").select(*REQUEST_KEY, "snapshot_ts", "body")


def response_rejects(responses: DataFrame) -> DataFrame:
    """Requests whose final response is an HTTP error or an unreadable body."""
    return rejected(final_responses(responses))


def rejected(final: DataFrame) -> DataFrame:
    """Those of the final requests that aren't usable, with the reason."""
    reason = reject_reason(F.col("status")).alias("reason")
    return final.filter(~F.col("usable")).select(*REQUEST_KEY, "snapshot_ts", "status", reason)


def rejects_by_entity(rejects: DataFrame) -> DataFrame:
    """Rejected requests counted per entity, collection run and reason."""
    return rejects.groupBy("source", "resource", "entity_id", "snapshot_ts", "reason").agg(
        F.count(F.lit(1)).alias("requests")
    )


def is_final(responses: DataFrame) -> bool:
    """True for the output of ``final_responses`` (already one row per request)."""
    return "usable" in responses.columns


def final_of(responses: DataFrame, source: str, resource: str | None = None) -> DataFrame:
    """Final requests of one source/resource, from raw landed rows or an already
    decoded frame (such as a stored decoded table), without decoding twice."""
    selected = select_resource(responses, source, resource)
    return selected if is_final(responses) else final_responses(selected)


def usable(responses: DataFrame, source: str, resource: str, schema: str | None = None) -> DataFrame:
    """Usable final responses of one resource, the body parsed into ``j`` when a schema is given."""
    decoded = final_of(responses, source, resource).filter("usable").select(*REQUEST_KEY, "snapshot_ts", "body")
    if schema is not None:
        decoded = decoded.withColumn("j", F.from_json("body", schema))
    return decoded


def requests(responses: DataFrame, source: str, resource: str, schema: str | None = None) -> DataFrame:
    """All final requests of one resource with a ``usable`` flag; usable bodies parsed into ``j``."""
    final = final_of(responses, source, resource)
    if schema is not None:
        final = final.withColumn("j", F.when(F.col("usable"), F.from_json("body", schema)))
    return final
