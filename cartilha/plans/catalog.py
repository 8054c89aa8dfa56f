"""Runnable jobs over a folder of source tables.

Every function takes a Spark session and the folder holding the source
tables (``<folder>/<table>.parquet``) and returns a DataFrame.  Jobs whose
purpose is to write a layer table write it into a fresh work folder under
the cluster's shared checkpoint folder and return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartilha import model
from cartilha.functions.numeric import coerce_nullable_long as whole_number
from cartilha.functions.numeric import threshold_flag as score_flag
from cartilha.functions.text import strip_unicode
from cartilha.operators import cleaning, lookups, quality
from cartilha.operators.indicators import target_for_year as target_of_year
from cartilha.operators.indicators import with_rates
from cartilha.operators.metrics import STAGE_COLUMNS
from cartilha.operators.metrics import run_summary as summarize_run
from cartilha.plans import analysis, gold, jobs, silver
from cartilha.plans.layout import Lakehouse
from cartilha.session import new_work_dir
from cartilha.sources import events as event_files
from cartilha.sources.tables import preview_rows, read_table, spread_thin_scan, table_path, write_table
from cartilha.streaming import ingest, monitors

PREVIEW_ROWS = 1000

# ---------------------------------------------------------------- inputs


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    if name == "alunos":
        return read_table(spark, sf_dir, name, model.ALUNOS_SCHEMA, spread=True)
    return read_table(spark, sf_dir, name)


def _event_path(sf_dir: str) -> str:
    return table_path(sf_dir, model.EVENT_TABLE)


def _event_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The inbox as a stream of file records.

    A stream source lists a folder or a glob; the last letter of the table
    name is turned into a one-letter class so the glob matches the table
    whether it is stored as one file or as a folder of part files.
    """
    path = _event_path(sf_dir)
    return event_files.stream_event_records(spark, f"{path[:-1]}[{path[-1]}]")


def _events(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread_thin_scan(event_files.read_event_records(spark, _event_path(sf_dir)))


def _streamed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid event rows, exactly as the streaming ingestion stores them."""
    return event_files.valid_event_rows(_events(spark, sf_dir))


def _union(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.union_batch_stream(_table(spark, sf_dir, "alunos"), _streamed(spark, sf_dir))


def _silver_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver.silver_alunos(
        _table(spark, sf_dir, "alunos"), _streamed(spark, sf_dir), _table(spark, sf_dir, "municipio")
    )


def _silver_target(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    if table == "meta_alfabetizacao_municipio":
        return silver.silver_meta_municipio(_table(spark, sf_dir, table), _table(spark, sf_dir, "municipio"))
    if table == "meta_alfabetizacao_uf":
        return silver.silver_meta_uf(_table(spark, sf_dir, table), _table(spark, sf_dir, "uf"))
    return silver.silver_meta_brasil(_table(spark, sf_dir, table))


def _silver_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    return {
        "alunos": _silver_students(spark, sf_dir),
        "municipio": silver.silver_municipio(_table(spark, sf_dir, "municipio")),
        "uf": silver.silver_uf(_table(spark, sf_dir, "uf")),
        **{t: _silver_target(spark, sf_dir, t) for t in model.TARGET_TABLES},
    }


def _base(spark: SparkSession, sf_dir: str) -> DataFrame:
    return gold.base_aggregate(_silver_students(spark, sf_dir))


FACT_TARGETS = {
    "municipio": "meta_alfabetizacao_municipio",
    "uf": "meta_alfabetizacao_uf",
    "brasil": "meta_alfabetizacao_brasil",
}
FACT_BUILDERS = {"municipio": gold.fact_municipality, "uf": gold.fact_state, "brasil": gold.fact_national}


def _fact(spark: SparkSession, sf_dir: str, level: str, base: DataFrame | None = None) -> DataFrame:
    base = base if base is not None else _base(spark, sf_dir)
    return FACT_BUILDERS[level](base, _silver_target(spark, sf_dir, FACT_TARGETS[level]))


def _facts(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    base = _base(spark, sf_dir)
    return tuple(_fact(spark, sf_dir, level, base) for level in ("municipio", "uf", "brasil"))


def _written(spark: SparkSession, df: DataFrame, purpose: str, table: str) -> DataFrame:
    """Write ``df`` as a layer table in a fresh work folder and read it back."""
    path = f"{new_work_dir(spark, purpose)}/{table}"
    write_table(df, path)
    return spark.read.parquet(path)


def _lake(spark: SparkSession, purpose: str, sf_dir: str | None = None) -> Lakehouse:
    """A fresh lakehouse; with ``sf_dir`` the source folder serves as Bronze batch."""
    return Lakehouse(new_work_dir(spark, purpose), bronze_batch_root=sf_dir)


def _drain_inbox(spark: SparkSession, sf_dir: str, lake: Lakehouse) -> ingest.DrainReport:
    report = ingest.drain(_event_stream(spark, sf_dir), lake)
    ingest.record_drains(spark, lake, report)
    return report


# ---------------------------------------------------------------- sources


def source_table_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole student table, with its declared schema, values unchanged."""
    return read_table(spark, sf_dir, "alunos", model.ALUNOS_SCHEMA)


def limit_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A preview of at most 1,000 student rows."""
    return preview_rows(read_table(spark, sf_dir, "alunos", model.ALUNOS_SCHEMA), PREVIEW_ROWS)


def json_document_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every event file as one row: its parsed fields and whether it is valid."""
    return event_files.scan_event_documents(_events(spark, sf_dir))


def event_file_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every event file with its ingestion status and the reason when not 'ok'."""
    return event_files.classify_event_files(_events(spark, sf_dir))


# ---------------------------------------------------------------- cleaning


def standardize_column_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The standardised name of every column of every source table."""
    tables = {t: _table(spark, sf_dir, t) for t in (*model.BATCH_TABLES, model.EVENT_TABLE)}
    return quality.standardized_names_report(spark, tables)


def strip_string_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Student rows with every string trimmed of Unicode white space."""
    return cleaning.strip_string_columns(_table(spark, sf_dir, "alunos"))


def dedup_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct whole student rows (NaN as null), as given otherwise."""
    return cleaning.dedup_rows(cleaning.nan_to_null_columns(_table(spark, sf_dir, "alunos")))


def threshold_flag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every batch student row with the literacy flag recomputed from the score."""
    alunos = _table(spark, sf_dir, "alunos")
    return alunos.select(
        "id_aluno", "proficiencia", score_flag("proficiencia", model.LITERACY_CUTOFF).alias("alfabetizado_calc")
    )


def union_batch_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch students plus valid streamed students, under the batch schema."""
    return _union(spark, sf_dir)


def key_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Streamed students whose id already appears among batch students."""
    return quality.key_overlap(_streamed(spark, sf_dir), _table(spark, sf_dir, "alunos"), "id_aluno")


# ---------------------------------------------------------------- silver


def silver_alunos(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, _silver_students(spark, sf_dir), "silver", "alunos")


def silver_meta_municipio(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _silver_target(spark, sf_dir, "meta_alfabetizacao_municipio")
    return _written(spark, df, "silver", "meta_alfabetizacao_municipio")


def silver_meta_uf(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, _silver_target(spark, sf_dir, "meta_alfabetizacao_uf"), "silver", "meta_alfabetizacao_uf")


def silver_meta_brasil(spark: SparkSession, sf_dir: str) -> DataFrame:
    df = _silver_target(spark, sf_dir, "meta_alfabetizacao_brasil")
    return _written(spark, df, "silver", "meta_alfabetizacao_brasil")


def silver_municipio(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, silver.silver_municipio(_table(spark, sf_dir, "municipio")), "silver", "municipio")


def silver_uf(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, silver.silver_uf(_table(spark, sf_dir, "uf")), "silver", "uf")


def mapping_key_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every lookup or target key held by two or more rows."""
    return quality.mapping_key_report(
        _table(spark, sf_dir, "municipio"),
        _table(spark, sf_dir, "uf"),
        *(lookups.encode_network(silver.silver_clean(_table(spark, sf_dir, t))) for t in FACT_TARGETS.values()),
    )


# ---------------------------------------------------------------- gold


def fact_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, _fact(spark, sf_dir, "municipio"), "gold", "fato_alfabetizacao_municipio")


def fact_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, _fact(spark, sf_dir, "uf"), "gold", "fato_alfabetizacao_uf")


def fact_national(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, _fact(spark, sf_dir, "brasil"), "gold", "fato_alfabetizacao_brasil")


def dim_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, gold.dim_municipality(_base(spark, sf_dir)).coalesce(1), "gold", "dim_municipio")


def dim_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, gold.dim_network(_base(spark, sf_dir)).coalesce(1), "gold", "dim_rede")


def dim_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, gold.dim_year(_base(spark, sf_dir)).coalesce(1), "gold", "dim_tempo")


def dim_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _written(spark, gold.dim_state(_base(spark, sf_dir)).coalesce(1), "gold", "dim_uf")


# ---------------------------------------------------------------- layer jobs


def _stream_and_refresh(spark: SparkSession, sf_dir: str, purpose: str) -> tuple[Lakehouse, jobs.RunLog]:
    lake = _lake(spark, purpose, sf_dir)
    _drain_inbox(spark, sf_dir, lake)
    log = jobs.RunLog()
    jobs.silver_load(spark, lake, log)
    return lake, log


def bronze_batch_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the six batch tables unchanged to Bronze; one row per table."""
    lake = _lake(spark, "bronze")
    log = jobs.RunLog()
    outcomes = jobs.bronze_batch_load(spark, sf_dir, lake, log)
    jobs.save_metrics(spark, lake, log)
    rows = [(o.tabela, o.linhas, o.colunas, o.status) for o in outcomes]
    return spark.createDataFrame(rows, "tabela string, linhas bigint, colunas int, status string")


def silver_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the inbox, then rebuild all six Silver tables; one row per table."""
    lake, log = _stream_and_refresh(spark, sf_dir, "silver")
    jobs.save_metrics(spark, lake, log)
    rows = [(o.tabela, o.linhas, o.status) for o in log.outcomes if o.camada == "silver"]
    return spark.createDataFrame(rows, "tabela string, linhas bigint, status string")


def gold_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain, refresh Silver, then publish the seven Gold tables; one row per table."""
    lake, log = _stream_and_refresh(spark, sf_dir, "gold")
    jobs.gold_load(spark, lake, log)
    jobs.save_metrics(spark, lake, log)
    rows = [(o.tabela, o.linhas) for o in log.outcomes if o.camada == "gold"]
    return spark.createDataFrame(rows, "tabela string, linhas bigint")


def batch_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze, Silver and Gold in order on a fresh lakehouse; status per table."""
    log = jobs.batch_run(spark, sf_dir, _lake(spark, "batch"))
    return log.outcomes_frame(spark)


def streaming_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """After a batch run, drain the inbox and rebuild Silver and Gold.

    Returns the final municipal fact, which covers batch students and every
    valid event drained.
    """
    lake = _lake(spark, "streaming")
    jobs.batch_run(spark, sf_dir, lake)
    jobs.streaming_run(spark, _event_stream(spark, sf_dir), lake)
    return spark.read.parquet(lake.gold("fato_alfabetizacao_municipio"))


def stage_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metrics of every stage of a batch run, from the metrics table."""
    lake = _lake(spark, "metrics")
    log = jobs.batch_run(spark, sf_dir, lake)
    metrics = spark.read.parquet(lake.metrics).where(F.col("execucao") == F.lit(log.execucao))
    return metrics.where(F.col("status") == F.lit(jobs.OK)).select(*STAGE_COLUMNS)


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-layer totals of a batch run's successful tables."""
    lake = _lake(spark, "summary")
    log = jobs.batch_run(spark, sf_dir, lake)
    metrics = spark.read.parquet(lake.metrics).where(F.col("execucao") == F.lit(log.execucao))
    return summarize_run(metrics)


# ---------------------------------------------------------------- streaming


def stream_json_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the inbox into the Bronze event log; the valid files' rows."""
    lake = _lake(spark, "ingest")
    _drain_inbox(spark, sf_dir, lake)
    return ingest.streamed_students(ingest.read_event_log(spark, lake))


def quarantined_event_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the inbox; the files set aside, with arrival and reason."""
    lake = _lake(spark, "quarantine")
    _drain_inbox(spark, sf_dir, lake)
    return ingest.quarantined_files(ingest.read_event_log(spark, lake))


def stream_drain_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per micro-batch of a drain: files, valid rows, quarantined files, seconds."""
    lake = _lake(spark, "drains")
    _drain_inbox(spark, sf_dir, lake)
    return monitors.drain_metrics(ingest.read_event_log(spark, lake), ingest.read_drains(spark, lake))


def stream_literacy_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running event counts per year, municipality and network, kept as state."""
    lake = _lake(spark, "counts")
    return monitors.run_literacy_counts(spark, _event_stream(spark, sf_dir), lake)


def stream_arrivals_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Files arriving per UTC day, valid and quarantined, maintained as a stream."""
    lake = _lake(spark, "arrivals")
    return monitors.run_arrivals_by_day(spark, _event_stream(spark, sf_dir), lake)


def stream_late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Events for an assessment year before their arrival year, maintained as a stream."""
    lake = _lake(spark, "late")
    return monitors.run_late_events(spark, _event_stream(spark, sf_dir), lake)


def stream_duplicate_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Texts that arrived in more than one file, with the first file and the span."""
    return monitors.duplicate_files(_events(spark, sf_dir))


def quarantine_resubmission(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined files with the valid file later sent in their place, and the delay between the two."""
    resent = spark.read.parquet(table_path(sf_dir, model.RESENT_TABLE))
    return monitors.repaired_files(_events(spark, sf_dir), resent)


# ---------------------------------------------------------------- analyses


def target_gap_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.target_gap(_fact(spark, sf_dir, "municipio"), model.MUNICIPAL_GRAIN)


def target_gap_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.target_gap(_fact(spark, sf_dir, "uf"), model.STATE_GRAIN)


def target_gap_national(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.target_gap(_fact(spark, sf_dir, "brasil"), model.NATIONAL_GRAIN)


def municipalities_below_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = _base(spark, sf_dir)
    gap = analysis.target_gap(_fact(spark, sf_dir, "municipio", base), model.MUNICIPAL_GRAIN)
    return analysis.municipalities_below_target(gap, gold.dim_municipality(base))


def target_series_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipal targets in long form, per base year, place, network and target year."""
    targets = _silver_target(spark, sf_dir, "meta_alfabetizacao_municipio")
    return analysis.target_series(targets, ("ano", "id_municipio", "ID_Rede"))


def literacy_by_school(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.literacy_by_school(_silver_students(spark, sf_dir))


def literacy_by_grade(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.literacy_by_grade(_silver_students(spark, sf_dir))


def literacy_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    states = silver.silver_uf(_table(spark, sf_dir, "uf"))
    return analysis.literacy_by_region(gold.state_counts(_base(spark, sf_dir)), states)


def literacy_trend_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.literacy_trend(_fact(spark, sf_dir, "municipio"))


def state_literacy_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.state_ranking(_fact(spark, sf_dir, "uf"))


def top_municipalities_by_literacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.top_municipalities(_fact(spark, sf_dir, "municipio"))


def proficiency_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.proficiency_quantiles(_silver_students(spark, sf_dir))


def literacy_flag_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.literacy_flag_audit(_silver_students(spark, sf_dir))


def unknown_codes_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.unknown_codes(_union(spark, sf_dir))


def unmatched_municipalities(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.unmatched_municipalities(_union(spark, sf_dir), _table(spark, sf_dir, "municipio"))


def conflicting_student_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.conflicting_student_records(_silver_students(spark, sf_dir))


def rollup_consistency_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.rollup_consistency(*_facts(spark, sf_dir))


def rate_above_100_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.rates_above_100(_fact(spark, sf_dir, "municipio"))


def target_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return analysis.target_coverage(*_facts(spark, sf_dir))


def literacy_by_booklet(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Literacy facts per year, test booklet and network, to spot a booklet that scores apart."""
    return analysis.literacy_by_booklet(_silver_students(spark, sf_dir))


def municipality_state_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipalities whose state is missing or contradicts their code, with their student rows."""
    municipios = silver.silver_municipio(_table(spark, sf_dir, "municipio"))
    states = silver.silver_uf(_table(spark, sf_dir, "uf"))
    return analysis.state_code_mismatches(_silver_students(spark, sf_dir), municipios, states)


def streamed_fact_revision(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipal facts that streamed students added or changed, against those of the batch alone."""
    alunos, streamed = _table(spark, sf_dir, "alunos"), _streamed(spark, sf_dir)
    municipios = _table(spark, sf_dir, "municipio")
    before, after = (
        with_rates(gold.municipal_counts(gold.base_aggregate(silver.silver_alunos(alunos, events, municipios))))
        for events in (streamed.limit(0), streamed)
    )
    return analysis.revised_facts(before, after)


def target_trajectory_gap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per municipality and network, the gap to later targets if the last yearly change continues."""
    targets = _silver_target(spark, sf_dir, "meta_alfabetizacao_municipio")
    return analysis.target_trajectory(_fact(spark, sf_dir, "municipio"), targets)


def weighted_literacy_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State literacy rates by sampling weight, with standard errors over schools."""
    return analysis.weighted_literacy(_silver_students(spark, sf_dir))


# ---------------------------------------------------------------- quality


def _bronze_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    tables = {t: _table(spark, sf_dir, t) for t in model.BATCH_TABLES}
    tables[model.STREAM_TABLE] = _streamed(spark, sf_dir).select(*model.STUDENT_COLUMNS, "arquivo")
    return tables


def profile_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile of every Bronze table, per column."""
    return quality.profile_tables(_bronze_tables(spark, sf_dir))


def validate_layer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Type, nulls and null share of every Silver column."""
    return quality.validate_tables(_silver_tables(spark, sf_dir))


def reconcile_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.reconcile_row_counts(
        _table(spark, sf_dir, "alunos"), _streamed(spark, sf_dir), _silver_students(spark, sf_dir)
    )


def compare_non_null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.compare_non_null_counts(_union(spark, sf_dir), _silver_students(spark, sf_dir))


def compare_shapes(spark: SparkSession, sf_dir: str) -> DataFrame:
    after = _silver_tables(spark, sf_dir)
    before = {t: _table(spark, sf_dir, t) for t in model.SILVER_TABLES}
    before["alunos"] = _union(spark, sf_dir)
    return quality.compare_shapes(spark, before, after)


def profile_distinct_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = {"alunos": _table(spark, sf_dir, "alunos"), model.EVENT_TABLE: _events(spark, sf_dir)}
    return quality.approx_distinct_profile(tables)


# ---------------------------------------------------------------- single operators over whole tables


def _clean_students(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch plus streamed students, trimmed, NaN as null and deduplicated (not decoded)."""
    return silver.silver_clean(_union(spark, sf_dir))


def _clean_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return silver.silver_clean(_table(spark, sf_dir, name))


def parquet_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One stored table read as it is, with the schema its files carry."""
    return spark.read.parquet(table_path(sf_dir, "alunos"))


def select_rename_drop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The municipal targets reduced to what a fact join needs: key, renamed base year, targets."""
    targets = _silver_target(spark, sf_dir, "meta_alfabetizacao_municipio")
    slim = targets.drop("Rede", "Municipio", "UF").withColumnsRenamed({"ano": "ano_base"})
    return slim.select("ano_base", "id_municipio", "ID_Rede", *model.TARGET_COLUMNS)


def drop_columns_by_prefix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State targets without the yearly target columns and the state abbreviation."""
    return cleaning.drop_columns_by_prefix(
        _table(spark, sf_dir, "meta_alfabetizacao_uf"), "meta_alfabetizacao_", also=("sigla_uf",)
    )


def target_for_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each municipal target row with the target of its own base year (null outside 2024-2030)."""
    targets = _silver_target(spark, sf_dir, "meta_alfabetizacao_municipio")
    return targets.select("ano", "id_municipio", "ID_Rede", target_of_year("ano").alias("meta"))


def drop_null_group_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver students whose year, municipality, state and network are all known."""
    return _silver_students(spark, sf_dir).dropna(subset=list(gold.FACT_REQUIRED))


def lookup_enrich(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batch students joined many-to-one to the municipality register on the code as text."""
    return lookups.lookup_enrich(
        _table(spark, sf_dir, "alunos"), _table(spark, sf_dir, "municipio"), ["id_municipio"], ["municipio_id"], "municipio"
    )


def lookup_cardinality_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows, distinct keys and largest repeat of each register's join key."""
    municipios, states = _table(spark, sf_dir, "municipio"), _table(spark, sf_dir, "uf")
    return quality.key_cardinality("municipio", municipios, [strip_unicode("municipio_id")]).unionByName(
        quality.key_cardinality("uf", states, [F.col("sigla")])
    )


def decode_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned students with the network code replaced by ID_Rede and Rede."""
    return lookups.decode_network(_clean_students(spark, sf_dir))


def encode_network(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned municipal targets with the label kept as Rede and its code added as ID_Rede."""
    return lookups.encode_network(_clean_table(spark, sf_dir, "meta_alfabetizacao_municipio"))


def _decode_one_flag(spark: SparkSession, sf_dir: str, column: str) -> DataFrame:
    return lookups.decode_flags(_clean_students(spark, sf_dir), {column: model.FLAG_LABELS[column]})


def decode_attendance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned students with presenca decoded in place (Ausente, Presente, else null)."""
    return _decode_one_flag(spark, sf_dir, "presenca")


def decode_literacy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned students with alfabetizado decoded in place."""
    return _decode_one_flag(spark, sf_dir, "alfabetizado")


def decode_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned students with preenchimento_caderno decoded in place."""
    return _decode_one_flag(spark, sf_dir, "preenchimento_caderno")


def enrich_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned state targets with the abbreviation replaced by the state's attributes."""
    return lookups.enrich_state(_clean_table(spark, sf_dir, "meta_alfabetizacao_uf"), _table(spark, sf_dir, "uf"))


def enrich_municipality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cleaned students with the municipality's name and state attached."""
    return lookups.enrich_municipality(_clean_students(spark, sf_dir), _table(spark, sf_dir, "municipio"))


def _with_target_columns(counts: DataFrame, targets: DataFrame, keys: tuple[str, ...], name: str) -> DataFrame:
    slim = targets.select(*keys, *model.TARGET_COLUMNS).dropna(subset=list(keys))
    lookups.check_unique_keys(slim, list(keys), name)
    return counts.join(slim, list(keys), "left")


def join_municipality_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipal counts with the seven target columns of their target row."""
    counts = gold.municipal_counts(_base(spark, sf_dir)).drop("UF")
    targets = _silver_target(spark, sf_dir, "meta_alfabetizacao_municipio")
    return _with_target_columns(counts, targets, model.MUNICIPAL_GRAIN, "meta_municipio")


def join_state_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State counts with the seven target columns of their target row."""
    counts = gold.state_counts(_base(spark, sf_dir))
    return _with_target_columns(counts, _silver_target(spark, sf_dir, "meta_alfabetizacao_uf"), model.STATE_GRAIN, "meta_uf")


def join_national_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """National counts with the seven target columns of their target row."""
    counts = gold.national_counts(_base(spark, sf_dir))
    targets = _silver_target(spark, sf_dir, "meta_alfabetizacao_brasil")
    return _with_target_columns(counts, targets, model.NATIONAL_GRAIN, "meta_brasil")


def conditional_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The four student counts per year, municipality, state and network."""
    return gold.municipal_counts(_base(spark, sf_dir))


def rollup_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipal counts summed per year, state and network."""
    return gold.state_counts(_base(spark, sf_dir))


def rollup_national(spark: SparkSession, sf_dir: str) -> DataFrame:
    """State counts summed per year and network."""
    return gold.national_counts(_base(spark, sf_dir))


def percentage_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Municipal counts with their three percentage rates."""
    return with_rates(gold.municipal_counts(_base(spark, sf_dir)))


def sort_nulls_last(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver municipal targets ordered by municipality name, unknown places last."""
    targets = _silver_target(spark, sf_dir, "meta_alfabetizacao_municipio")
    return targets.orderBy(F.col("Municipio").asc_nulls_last(), "id_municipio", "ano", "Rede")


def coerce_nullable_int(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct trimmed network value of the students, parsed as a whole number, with its rows."""
    values = _union(spark, sf_dir).select(strip_unicode("rede").alias("valor"))
    per_value = values.groupBy("valor").agg(F.count(F.lit(1)).alias("linhas"))
    return per_value.select("valor", whole_number("valor").alias("numero"), "linhas")


def stream_parquet_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the inbox into the append-only event log; every file's row with its status."""
    lake = _lake(spark, "append")
    _drain_inbox(spark, sf_dir, lake)
    return ingest.read_event_log(spark, lake).drop("ingerido_em")


def stream_consume_once(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drain the inbox twice; the second drain finds nothing new, so every valid file is there once."""
    lake = _lake(spark, "once")
    _drain_inbox(spark, sf_dir, lake)
    _drain_inbox(spark, sf_dir, lake)
    return ingest.streamed_students(ingest.read_event_log(spark, lake))


def profile_shape(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.profile_shape(_bronze_tables(spark, sf_dir))


def profile_nulls(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.profile_nulls(_bronze_tables(spark, sf_dir))


def profile_distinct(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.profile_distinct(_bronze_tables(spark, sf_dir))


def profile_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality.profile_duplicates(_bronze_tables(spark, sf_dir))


def silver_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The Silver rules applied to batch plus streamed students, without writing."""
    return _silver_students(spark, sf_dir)
