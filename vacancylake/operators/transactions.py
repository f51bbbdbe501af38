"""Deliveries applied page by page: each feed page takes effect as a whole or not at all.

Pages run one after another, by their last delivery. A page is refused if any of its deliveries is rejected,
and what a delivery meets depends on the pages committed before: an event belongs to the first committed page that
delivers it, with the advertisement and status it had there. That dependency only matters for events that
different pages deliver differently. For those, all pages are judged in rounds: a page is refused if one of its
events cannot pass, and committed if all of them pass whatever the open pages turn out to be; refused pages drop
out, and the next round starts from what is left. Each round settles the earliest open page at least, and usually
nearly all. Rounds read only (event, page) pairs of such events, never payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.text import is_unicode_blank
from vacancylake.operators import state as C
from vacancylake.operators.ordering import position_in_group
from vacancylake.session import materialize


def _version(number: str) -> Column:
    """What a delivery offers or an event holds: number, advertisement, whether its status is usable, and time."""
    usable = F.col("source_status").isNotNull() & ~is_unicode_blank(F.col("source_status"))
    return F.struct(
        F.col(number).alias("event_id"),
        F.col("source_job_id").alias("job"),
        usable.alias("usable"),
        F.col("source_updated_at").alias("t"),
    )


def in_transactions(deliveries: DataFrame) -> DataFrame:
    """Add ``tx``, the greatest arrival number of a delivery's page; without a page it stands alone."""
    pages = deliveries.where("feed_page_id IS NOT NULL").groupBy("feed_page_id").agg(F.max("arrival_seq").alias("_last"))
    return deliveries.join(pages, "feed_page_id", "left").withColumn("tx", F.coalesce("_last", "arrival_seq")).drop("_last")


def _facts(screened: DataFrame, events: DataFrame, state: DataFrame) -> DataFrame:
    """Each delivery with what it offers, the stored event of its id, and whether its state row is broken."""
    slim = screened.select("arrival_seq", "feed_page_id", "source_event_id", "source_job_id", "reject_reason", _version("arrival_seq").alias("own"))
    valid = slim.where("reject_reason IS NULL")
    stored = (
        events.select("source_event_id", "event_id", _version("event_id").alias("v"))
        .join(valid.select("source_event_id").distinct(), "source_event_id", "left_semi")
        .groupBy("source_event_id")
        .agg(F.min_by("v", "event_id").alias("stored"))
    )
    seeds = C.prior_events(state.select("source_job_id", "latest_event_id"), events, valid.select("source_job_id").distinct())
    lost = seeds.where("_seed_found IS NULL").select("source_job_id", F.lit(True).alias("lost"))
    return in_transactions(slim).join(stored, "source_event_id", "left").join(lost, "source_job_id", "left")


def _claims(facts: DataFrame) -> DataFrame:
    """Per new event and page: what the page's first valid delivery offers, and whether the page names one
    advertisement only."""
    new = facts.where("reject_reason IS NULL AND stored IS NULL")
    return new.groupBy("source_event_id", "tx").agg(
        F.min_by("own", "arrival_seq").alias("own"), (F.min("source_job_id") == F.max("source_job_id")).alias("one_job")
    )


def _per_event(claims: DataFrame) -> DataFrame:
    """The earliest page of each event, and whether all pages agree on the event or none can use it."""
    return claims.groupBy("source_event_id").agg(
        F.min_by(F.struct("tx", "own", "committed"), "tx").alias("first"),
        (F.min("own.usable") & (F.min("own.job") == F.max("own.job"))).alias("agreed"),
        (~F.max("own.usable")).alias("hopeless"),
    )


def refused_pages(facts: DataFrame, claims: DataFrame) -> DataFrame:
    """(tx) of the pages that cannot commit."""
    of_stored = F.col("stored").isNotNull() & ((F.col("stored.job") != F.col("source_job_id")) | ~F.col("stored.usable"))
    by_itself = facts.where(F.col("reject_reason").isNotNull() | F.col("lost") | of_stored).select("tx")
    refused = materialize(by_itself.unionByName(claims.where("NOT one_job").select("tx")).distinct(), "refused-pages")

    left = claims.join(refused, "tx", "left_anti").select("source_event_id", "tx", "own", F.lit(False).alias("committed"))
    disputed = _per_event(left).where("NOT agreed").select("source_event_id")
    left = materialize(left.join(disputed, "source_event_id", "left_semi"), "disputed-events")
    passes = (
        F.when(F.col("hopeless"), False)
        .when(F.col("agreed"), True)
        .when(F.col("first.tx") == F.col("tx"), F.col("first.own.usable"))
        .when(F.col("first.committed"), F.col("first.own.usable") & (F.col("first.own.job") == F.col("own.job")))
    )
    while True:
        judged = left.join(_per_event(left), "source_event_id").withColumn("passes", passes)
        pages = materialize(
            judged.groupBy("tx").agg(
                F.max(F.coalesce(~F.col("passes"), F.lit(False))).alias("fails"),
                F.min(F.coalesce("passes", F.lit(False))).alias("commits"),
            ),
            "judged-pages",
        )
        refused = refused.unionByName(pages.where("fails").select("tx"))
        if pages.where("NOT fails AND NOT commits").isEmpty():
            return refused
        kept = pages.where("NOT fails").select("tx", F.col("commits").alias("committed"))
        left = materialize(left.drop("committed").join(kept, "tx"), "disputed-events")


def apply_pages(screened: DataFrame, events: DataFrame, state: DataFrame) -> dict[str, DataFrame]:
    """Decide every page of ``screened`` deliveries against the stored log and state.

    ``transactions`` has one row per page, ``deliveries`` one per delivery with its ``reason`` if rejected,
    ``owners`` the first committed delivery of each new event, and ``decided`` the state's changes in order.
    """
    facts = materialize(_facts(screened, events, state), "page-deliveries")
    claims = materialize(_claims(facts), "new-events")
    refused = refused_pages(facts, claims)
    committed = claims.join(refused, "tx", "left_anti")
    owners = materialize(
        committed.groupBy("source_event_id").agg(F.min_by(F.struct("tx", "own"), "tx").alias("owner")), "event-owners"
    )

    # what a delivery's event holds once its page is tried: stored before, by an earlier page, or by its own
    met = F.coalesce("stored", F.when(F.col("owner.tx") <= F.col("tx"), F.col("owner.own")), "first")
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("met.job") != F.col("source_job_id"), C.EVENT_NOT_FOUND)
        .when(~F.col("met.usable"), C.UNUSABLE_STATUS)
        .when(F.col("lost"), C.CURRENT_NOT_FOUND)
    )
    own_first = claims.select("source_event_id", "tx", F.col("own").alias("first"))
    deliveries = facts.join(owners, "source_event_id", "left").join(own_first, ["source_event_id", "tx"], "left")
    deliveries = materialize(
        deliveries.withColumn("met", met)
        .withColumn("reason", reason)
        .select("arrival_seq", "tx", "feed_page_id", "source_event_id", "source_job_id", "met", "reason"),
        "judged-deliveries",
    )
    pages = deliveries.groupBy(F.col("tx").alias("last_arrival_seq")).agg(
        F.first("feed_page_id").alias("feed_page_id"), F.count(F.lit(1)).alias("deliveries"), F.count("reason").alias("rejects")
    )

    taken = deliveries.join(refused, "tx", "left_anti")
    ordered = position_in_group(taken, "source_job_id", "tx", "arrival_seq", "ord")
    rows = ordered.select("source_job_id", "ord", "met.event_id", "source_event_id", "met.t", "tx", F.lit(False).alias("is_seed"))
    seeds = C.prior_events(state.select("source_job_id", "latest_event_id"), events, taken.select("source_job_id").distinct())
    seeds = seeds.select(
        "source_job_id",
        F.lit(C.SEED_ORDER).cast("long").alias("ord"),
        F.col("latest_event_id").alias("event_id"),
        F.col("_seed_source_event_id").alias("source_event_id"),
        F.col("_seed_t").alias("t"),
        F.lit(None).cast("long").alias("tx"),
        F.lit(True).alias("is_seed"),
    )
    decided = materialize(C.scan_in_order(materialize(rows.unionByName(seeds), "ordered-deliveries")), "decided")

    inserted = owners.groupBy(F.col("owner.tx").alias("last_arrival_seq")).agg(F.count(F.lit(1)).alias("inserted"))
    changes = decided.where("accepted AND NOT is_seed").groupBy(F.col("tx").alias("last_arrival_seq")).agg(F.count(F.lit(1)).alias("state_changes"))
    transactions = (
        pages.join(inserted, "last_arrival_seq", "left")
        .join(changes, "last_arrival_seq", "left")
        .select(
            *pages.columns,
            (F.col("rejects") == 0).alias("committed"),
            F.coalesce("inserted", F.lit(0)).cast("long").alias("inserted"),
            F.coalesce("state_changes", F.lit(0)).cast("long").alias("state_changes"),
        )
    )
    return {"transactions": transactions, "deliveries": deliveries, "owners": owners, "decided": decided}
