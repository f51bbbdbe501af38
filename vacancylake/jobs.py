"""Runnable jobs: each reads the tables it needs from one folder and returns its result.

Every function here has the signature ``(spark, root) -> DataFrame``, where ``root`` is a folder
holding the tables as ``<name>.parquet``. The functions only wire readers to operators; the work
is in :mod:`vacancylake.operators`, :mod:`vacancylake.plans` and :mod:`vacancylake.streaming`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vacancylake.operators import analyses as A
from vacancylake.operators import classifier as ML
from vacancylake.operators import descriptions as DS
from vacancylake.operators import estimates as X
from vacancylake.operators import marts as M
from vacancylake.operators import skills as K
from vacancylake.operators import events as E
from vacancylake.operators import pages as S
from vacancylake.operators import payloads as P
from vacancylake.operators import quality as Q
from vacancylake.operators import replay as R
from vacancylake.operators import state as C
from vacancylake.operators import evidence, history, structure, tracing
from vacancylake.operators import vacancies as V
from vacancylake.plans import repair
from vacancylake.plans.batch import run_batch
from vacancylake.plans.by_page import run_pages
from vacancylake.plans.store import IngestStore
from vacancylake.session import new_work_dir
from vacancylake.sources.tables import read_table


def _ads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "job_ads")


def active_ads(spark: SparkSession, root: str) -> DataFrame:
    return A.active_ads(_ads(spark, root))


def active_by_role(spark: SparkSession, root: str) -> DataFrame:
    return A.active_by_role(_ads(spark, root))


def english_ads(spark: SparkSession, root: str) -> DataFrame:
    return A.english_ads(_ads(spark, root))


def active_by_city(spark: SparkSession, root: str) -> DataFrame:
    return A.active_by_city(_ads(spark, root))


def early_career_ads(spark: SparkSession, root: str) -> DataFrame:
    return A.early_career_ads(_ads(spark, root))


def skill_frequency(spark: SparkSession, root: str) -> DataFrame:
    return A.skill_frequency(_ads(spark, root))


def recurring_skills(spark: SparkSession, root: str) -> DataFrame:
    return A.recurring_skills(_ads(spark, root))


def role_comparison(spark: SparkSession, root: str) -> DataFrame:
    return A.role_comparison(_ads(spark, root))


def status_by_role(spark: SparkSession, root: str) -> DataFrame:
    return A.status_by_role(_ads(spark, root))


def active_share_by_role(spark: SparkSession, root: str) -> DataFrame:
    return A.active_share_by_role(_ads(spark, root))


def active_share_cte(spark: SparkSession, root: str) -> DataFrame:
    return A.active_share_cte(_ads(spark, root))


def role_rank(spark: SparkSession, root: str) -> DataFrame:
    return A.role_rank(_ads(spark, root))


def recency_in_role(spark: SparkSession, root: str) -> DataFrame:
    return A.recency_in_role(_ads(spark, root))


def newest_per_role(spark: SparkSession, root: str) -> DataFrame:
    return A.newest_per_role(_ads(spark, root))


def publication_gaps(spark: SparkSession, root: str) -> DataFrame:
    return A.publication_gaps(_ads(spark, root))


def cumulative_by_role(spark: SparkSession, root: str) -> DataFrame:
    return A.cumulative_by_role(_ads(spark, root))


def employer_rank(spark: SparkSession, root: str) -> DataFrame:
    return A.employer_rank(_ads(spark, root))


def city_share(spark: SparkSession, root: str) -> DataFrame:
    return A.city_share(_ads(spark, root))


def duplicate_ads(spark: SparkSession, root: str) -> DataFrame:
    return A.duplicate_ads(_ads(spark, root))


def employer_vs_average(spark: SparkSession, root: str) -> DataFrame:
    return A.employer_vs_average(_ads(spark, root))


def weekly_volume(spark: SparkSession, root: str) -> DataFrame:
    return A.weekly_volume(_ads(spark, root))


def role_by_location(spark: SparkSession, root: str) -> DataFrame:
    return A.role_by_location(_ads(spark, root))


def language_mart(spark: SparkSession, root: str) -> DataFrame:
    return A.language_mart(_ads(spark, root))


def experience_levels(spark: SparkSession, root: str) -> DataFrame:
    return A.experience_levels(_ads(spark, root))


def ad_search(spark: SparkSession, root: str) -> DataFrame:
    return A.ad_search(_ads(spark, root), **A.DEFAULT_SEARCH)


def approx_distinct_employers_by_role(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_employers_by_role(_ads(spark, root))


def approx_skill_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_skill_heavy_hitters(_ads(spark, root))


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def prepare_delivery_payloads(spark: SparkSession, root: str) -> DataFrame:
    return P.prepare_delivery_payloads(_t(spark, root, "ad_deliveries"))


def verify_stored_hashes(spark: SparkSession, root: str) -> DataFrame:
    return P.verify_stored_hashes(_t(spark, root, "ad_events"))


def payload_null_rates(spark: SparkSession, root: str) -> DataFrame:
    return P.payload_null_rates(_t(spark, root, "ad_deliveries"))


def schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return P.schema_drift(_t(spark, root, "ad_deliveries"))


def append_event_log(spark: SparkSession, root: str) -> DataFrame:
    return E.append_event_log(_t(spark, root, "ad_deliveries"), _t(spark, root, "ad_events"))


def delivery_receipts(spark: SparkSession, root: str) -> DataFrame:
    return E.delivery_receipts(_t(spark, root, "ad_deliveries"), _t(spark, root, "ad_events"))


def events_history(spark: SparkSession, root: str) -> DataFrame:
    return E.events_history(_t(spark, root, "ad_events"))


def conflicting_replays(spark: SparkSession, root: str) -> DataFrame:
    return E.conflicting_replays(_t(spark, root, "ad_deliveries"))


def _dss(spark: SparkSession, root: str):
    return _t(spark, root, "ad_deliveries"), _t(spark, root, "ad_events"), _t(spark, root, "ad_state")


def state_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return C.state_outcomes(*_dss(spark, root))


def maintain_current_state(spark: SparkSession, root: str) -> DataFrame:
    return C.maintain_current_state(*_dss(spark, root))


def ingest_run_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.ingest_run_counts(*_dss(spark, root))


def state_with_event(spark: SparkSession, root: str) -> DataFrame:
    return C.state_with_event(_t(spark, root, "ad_state"), _t(spark, root, "ad_events"))


def state_set_from_event(spark: SparkSession, root: str) -> DataFrame:
    return C.state_set_from_event(_t(spark, root, "ad_events"), _t(spark, root, "ad_state"))


def _stored(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    names = ("ad_events", "ad_state", "feed_progress", "job_ads", "ad_deliveries")
    return {n: _t(spark, root, n) for n in names}


def check_required(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_required(_stored(spark, root))


def check_not_blank(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_not_blank(_stored(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_unique(_stored(spark, root))


def check_json_object(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_json_object(_stored(spark, root))


def check_no_contacts(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_no_contacts(_stored(spark, root))


def check_privacy_flag(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_privacy_flag(_t(spark, root, "ad_events"))


def check_seen_order(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_seen_order(_t(spark, root, "ad_state"))


def check_event_owner(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_event_owner(_t(spark, root, "ad_state"), _t(spark, root, "ad_events"))


def check_delete_restrict(spark: SparkSession, root: str) -> DataFrame:
    return Q.check_delete_restrict(_t(spark, root, "ad_events"), _t(spark, root, "ad_state"))


def data_quality_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.data_quality_audit(_stored(spark, root))


def lifecycle_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.lifecycle_audit(_t(spark, root, "ad_events"), _t(spark, root, "ad_state"))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    return Q.table_counts(_t(spark, root, "ad_events"), _t(spark, root, "ad_state"), _t(spark, root, "feed_progress"))


def unexpected_values(spark: SparkSession, root: str) -> DataFrame:
    return Q.unexpected_values(_stored(spark, root))


def ingest_feed_pages(spark: SparkSession, root: str) -> DataFrame:
    return S.ingest_feed_pages(_t(spark, root, "feed_pages"))


def feed_items_to_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return S.feed_items_to_deliveries(_t(spark, root, "feed_pages"))


def advance_feed_progress(spark: SparkSession, root: str) -> DataFrame:
    return S.advance_feed_progress(_t(spark, root, "feed_pages"), _t(spark, root, "feed_progress"))


def feed_staleness(spark: SparkSession, root: str) -> DataFrame:
    return S.feed_staleness(_t(spark, root, "feed_pages"), _t(spark, root, "feed_progress"))


def project_state_to_ads(spark: SparkSession, root: str) -> DataFrame:
    return M.project_state_to_ads(_t(spark, root, "ad_state"))


def open_vacancies(spark: SparkSession, root: str) -> DataFrame:
    return M.open_vacancies(_t(spark, root, "ad_state"))


def ad_locations(spark: SparkSession, root: str) -> DataFrame:
    return M.ad_locations(_t(spark, root, "ad_state"))


def advertisement_fact(spark: SparkSession, root: str) -> DataFrame:
    return M.advertisement_fact(_t(spark, root, "ad_state"))


def employer_dimension(spark: SparkSession, root: str) -> DataFrame:
    return M.employer_dimension(_ads(spark, root))


def closures_by_week(spark: SparkSession, root: str) -> DataFrame:
    return M.closures_by_week(_t(spark, root, "ad_events"))


def ad_lifetimes(spark: SparkSession, root: str) -> DataFrame:
    return M.ad_lifetimes(_t(spark, root, "ad_events"))


def event_field_changes(spark: SparkSession, root: str) -> DataFrame:
    return M.event_field_changes(_t(spark, root, "ad_events"))


def skill_normalise(spark: SparkSession, root: str) -> DataFrame:
    return K.skill_normalise(_ads(spark, root), _t(spark, root, "skill_aliases"))


def skill_pairs(spark: SparkSession, root: str) -> DataFrame:
    return K.skill_pairs(_ads(spark, root), _t(spark, root, "skill_aliases"))


def skill_demand_weekly(spark: SparkSession, root: str) -> DataFrame:
    return K.skill_demand_weekly(_ads(spark, root), _t(spark, root, "skill_aliases"))


def description_skill_mentions(spark: SparkSession, root: str) -> DataFrame:
    return DS.description_skill_mentions(_t(spark, root, "ad_deliveries"), _t(spark, root, "skill_aliases"))


def role_family_classifier(spark: SparkSession, root: str) -> DataFrame:
    return ML.role_family_classifier(_ads(spark, root))


def ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return X.ingest_lag_quantiles(_t(spark, root, "ad_deliveries"))


def approx_weekly_distinct_ads(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_weekly_distinct_ads(_t(spark, root, "ad_deliveries"))


def _new_store(spark: SparkSession, root: str, label: str) -> IngestStore:
    """A fresh store that starts from the stored log, state and cursors."""
    return IngestStore(spark, new_work_dir(spark, label), *[_t(spark, root, t) for t in ("ad_events", "ad_state", "feed_progress")])


def commit_by_page(spark: SparkSession, root: str) -> DataFrame:
    """The whole delivery table, each feed page as a transaction of its own, into a fresh store."""
    return run_pages(_new_store(spark, root, "page-transactions"), 0, _t(spark, root, "ad_deliveries"))


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The whole delivery table as one batch in quarantine mode, into a fresh store."""
    store = _new_store(spark, root, "ingest-batch")
    return run_batch(store, 0, _t(spark, root, "ad_deliveries"), _t(spark, root, "feed_pages"), quarantine=True)


def repost_intervals(spark: SparkSession, root: str) -> DataFrame:
    return M.repost_intervals(_ads(spark, root))


def skill_category_share(spark: SparkSession, root: str) -> DataFrame:
    return K.skill_category_share(_ads(spark, root), _t(spark, root, "skill_aliases"))


def employer_activity_by_week(spark: SparkSession, root: str) -> DataFrame:
    return M.employer_activity_by_week(_t(spark, root, "ad_events"))


def enforce_constraints(spark: SparkSession, root: str) -> DataFrame:
    return repair.enforce_constraints(_stored(spark, root), new_work_dir(spark, "constrained-tables"))


def rebuild_state_from_log(spark: SparkSession, root: str) -> DataFrame:
    return repair.rebuild_state(_t(spark, root, "ad_events"), _t(spark, root, "ad_state"), new_work_dir(spark, "rebuilt-state"))


def vacancy_stock_weekly(spark: SparkSession, root: str) -> DataFrame:
    return R.vacancy_stock_weekly(_t(spark, root, "ad_events"))


def vacancy_groups(spark: SparkSession, root: str) -> DataFrame:
    return V.vacancy_groups(_t(spark, root, "ad_texts"))


def job_ad_skills(spark: SparkSession, root: str) -> DataFrame:
    return K.job_ad_skills(_ads(spark, root), _t(spark, root, "ad_texts"), _t(spark, root, "skill_aliases"))


def role_skill_profile(spark: SparkSession, root: str) -> DataFrame:
    return K.role_skill_profile(_ads(spark, root), _t(spark, root, "skill_aliases"))


def trace_feed_entries(spark: SparkSession, root: str) -> DataFrame:
    return tracing.trace_feed_entries(_t(spark, root, "feed_pages"), *_dss(spark, root))


def pages_to_refetch(spark: SparkSession, root: str) -> DataFrame:
    return S.pages_to_refetch(_t(spark, root, "feed_pages"))


def vacancy_survival(spark: SparkSession, root: str) -> DataFrame:
    return M.vacancy_survival(_t(spark, root, "ad_events"))


def advertisement_history(spark: SparkSession, root: str) -> DataFrame:
    return history.advertisement_history(_t(spark, root, "ad_events"))


def payload_structure(spark: SparkSession, root: str) -> DataFrame:
    return structure.payload_structure(_t(spark, root, "ad_deliveries"))


def question_evidence(spark: SparkSession, root: str) -> DataFrame:
    return evidence.question_evidence(_ads(spark, root), _t(spark, root, "ad_texts"))
