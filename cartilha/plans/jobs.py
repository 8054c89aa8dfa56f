"""Layer jobs: Bronze batch load, Silver refresh, Gold publication, and runs.

Jobs own all reading and writing.  Each table's stage is measured (rows in
and out, columns, seconds, stored bytes) and reported with a status:

* Bronze and Silver isolate failures per table: a failed table is reported
  and the others go on; a table whose input failed is skipped, so no later
  layer reads a stale table;
* Gold stops on any failure (a repeated target key included).

The tables of one layer do not depend on each other, so their writes are
submitted concurrently from a small thread pool: Spark schedules the jobs
side by side, and small tables no longer wait for the large one.  Stored
sizes of all tables of a run are measured afterwards in one listing job.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import PySparkAssertionError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartilha import model
from cartilha.operators.metrics import stage_metrics_frame, stored_bytes_many
from cartilha.plans import gold, silver, student_growth
from cartilha.plans.layout import Lakehouse
from cartilha.sources.events import EVENT_STATUS_OK
from cartilha.sources.tables import preview_rows, read_parquet_folder, read_table, table_path, write_table
from cartilha.streaming.ingest import drain, read_event_log, record_drains, streamed_students

OK, FAILED, SKIPPED = "ok", "failed", "skipped"
MAX_CONCURRENT_TABLES = 8
RUNS_SCHEMA = T.StructType(
    [
        T.StructField("execucao", T.IntegerType()),
        *(T.StructField(c, T.LongType()) for c in ("arquivos_validos", "arquivos_quarentena", "linhas_silver", "linhas_fato", "alunos_avaliados")),
    ]
)

# Silver table -> Bronze tables it reads (students also read the event log).
SILVER_INPUTS = {
    "alunos": ("alunos", "municipio"),
    "municipio": ("municipio",),
    "uf": ("uf",),
    "meta_alfabetizacao_municipio": ("meta_alfabetizacao_municipio", "municipio"),
    "meta_alfabetizacao_uf": ("meta_alfabetizacao_uf", "uf"),
    "meta_alfabetizacao_brasil": ("meta_alfabetizacao_brasil",),
}
GOLD_INPUTS = ("alunos", "meta_alfabetizacao_municipio", "meta_alfabetizacao_uf", "meta_alfabetizacao_brasil")


@dataclass
class Outcome:
    camada: str
    tabela: str
    status: str
    linhas: int | None = None
    colunas: int | None = None
    erro: str | None = None


@dataclass
class Stage:
    """Measurements of one table's stage; sizes are filled in afterwards."""

    camada: str
    tabela: str
    status: str
    linhas_entrada: int | None = None
    linhas_saida: int | None = None
    colunas: int | None = None
    segundos: float | None = None
    in_paths: tuple[str, ...] = ()
    out_path: str | None = None
    erro: str | None = None


@dataclass
class RunLog:
    """Outcomes and stage measurements of one run (a few rows per table)."""

    execucao: str = field(default_factory=lambda: uuid.uuid4().hex[:12])
    outcomes: list[Outcome] = field(default_factory=list)
    stages: list[Stage] = field(default_factory=list)

    def status(self, camada: str, tabela: str) -> str | None:
        for o in self.outcomes:
            if o.camada == camada and o.tabela == tabela:
                return o.status
        return None

    def record(self, outcome: Outcome, stage: Stage) -> None:
        self.outcomes.append(outcome)
        self.stages.append(stage)

    def outcomes_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(o.camada, o.tabela, o.linhas, o.status) for o in self.outcomes]
        return spark.createDataFrame(rows, "camada string, tabela string, linhas bigint, status string")

    def metrics_frame(self, spark: SparkSession) -> DataFrame:
        """Stage metrics with stored sizes, measured for all tables in one job."""
        paths = [p for s in self.stages if s.status == OK for p in (*s.in_paths, s.out_path)]
        sizes = stored_bytes_many(spark, paths)
        rows = []
        for s in self.stages:
            measured = s.status == OK
            rows.append(
                {
                    "execucao": self.execucao,
                    "camada": s.camada,
                    "tabela": s.tabela,
                    "status": s.status,
                    "linhas_entrada": s.linhas_entrada,
                    "linhas_saida": s.linhas_saida,
                    "colunas": s.colunas,
                    "segundos": s.segundos,
                    "bytes_antes": sum(sizes[p] for p in s.in_paths) if measured else None,
                    "bytes_depois": sizes[s.out_path] if measured else None,
                    "erro": s.erro,
                }
            )
        return stage_metrics_frame(spark, rows)


def _observed_rows(obs: Observation) -> int | None:
    """Rows counted by an observation, or None when the stage did not use it."""
    try:
        return int(obs.get["linhas"])
    except PySparkAssertionError:
        return None


def _counted(df: DataFrame, obs: Observation) -> DataFrame:
    return df.observe(obs, F.count(F.lit(1)).alias("linhas"))


Builder = Callable[[Observation], DataFrame]
Task = Callable[[], tuple[Outcome, Stage]]


def _measured_write(
    camada: str, tabela: str, build: Builder, out_path: str, in_paths: list[str], write: Callable[[DataFrame, str], None] = write_table
) -> tuple[Outcome, Stage]:
    """Build, observe and write one table; a failure becomes a 'failed' outcome."""
    obs_in, obs_out = Observation(f"in-{camada}-{tabela}"), Observation(f"out-{camada}-{tabela}")
    started = time.perf_counter()
    try:
        df = build(obs_in)
        df = df.observe(obs_out, F.count(F.lit(1)).alias("linhas"))
        write(df, out_path)
    except Exception as exc:
        return Outcome(camada, tabela, FAILED, erro=str(exc)), Stage(camada, tabela, FAILED, erro=str(exc))
    seconds = time.perf_counter() - started
    rows_out = int(obs_out.get["linhas"])
    stage = Stage(
        camada,
        tabela,
        OK,
        linhas_entrada=_observed_rows(obs_in),
        linhas_saida=rows_out,
        colunas=len(df.columns),
        segundos=seconds,
        in_paths=tuple(in_paths),
        out_path=out_path,
    )
    return Outcome(camada, tabela, OK, rows_out, len(df.columns)), stage


def _run_concurrently(tasks: list[Task]) -> list[tuple[Outcome, Stage]]:
    """Run table tasks side by side; results keep the order of ``tasks``."""
    if len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_TABLES, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def bronze_batch_load(
    spark: SparkSession, source_root: str, lake: Lakehouse, log: RunLog, limit: int | None = None
) -> list[Outcome]:
    """Copy each source table unchanged to Bronze; a failed table does not stop the others."""

    def task(table: str) -> Task:
        src = table_path(source_root, table)

        def build(obs: Observation) -> DataFrame:
            df = _counted(spark.read.parquet(src), obs)
            return preview_rows(df, limit) if limit is not None else df

        return lambda: _measured_write("bronze", table, build, lake.bronze(table), [src])

    results = _run_concurrently([task(t) for t in model.BATCH_TABLES])
    for outcome, stage in results:
        log.record(outcome, stage)
    return [o for o, _ in results]


def _silver_builders(spark: SparkSession, lake: Lakehouse) -> dict[str, Builder]:
    def bronze(t: str) -> DataFrame:
        return read_table(spark, lake.bronze_batch, t, spread=t == "alunos")

    def students(obs: Observation) -> DataFrame:
        batch = bronze("alunos")
        stream = streamed_students(read_event_log(spark, lake))
        combined = _counted(silver.union_batch_stream(batch, stream), obs)
        return silver.silver_transform(combined, "alunos", municipios=bronze("municipio"))

    return {
        "alunos": students,
        "municipio": lambda obs: silver.silver_municipio(_counted(bronze("municipio"), obs)),
        "uf": lambda obs: silver.silver_uf(_counted(bronze("uf"), obs)),
        "meta_alfabetizacao_municipio": lambda obs: silver.silver_meta_municipio(
            _counted(bronze("meta_alfabetizacao_municipio"), obs), bronze("municipio")
        ),
        "meta_alfabetizacao_uf": lambda obs: silver.silver_meta_uf(
            _counted(bronze("meta_alfabetizacao_uf"), obs), bronze("uf")
        ),
        "meta_alfabetizacao_brasil": lambda obs: silver.silver_meta_brasil(
            _counted(bronze("meta_alfabetizacao_brasil"), obs)
        ),
    }


def silver_load(
    spark: SparkSession, lake: Lakehouse, log: RunLog, tables: tuple[str, ...] = model.SILVER_TABLES
) -> list[Outcome]:
    """Rebuild Silver tables (all by default) from Bronze, including every ingested event.

    A table is skipped when a Bronze input failed earlier in the same run.
    """
    builders = _silver_builders(spark, lake)

    def task(table: str) -> Task:
        inputs = SILVER_INPUTS[table]
        if any(log.status("bronze", t) not in (None, OK) for t in inputs):
            return lambda: (Outcome("silver", table, SKIPPED), Stage("silver", table, SKIPPED))
        in_paths = [lake.bronze(inputs[0])] + ([lake.event_log] if table == "alunos" else [])
        return lambda: _measured_write("silver", table, builders[table], lake.silver(table), in_paths)

    results = _run_concurrently([task(t) for t in tables])
    for outcome, stage in results:
        log.record(outcome, stage)
    return [o for o, _ in results]


def _extend_students(spark: SparkSession, lake: Lakehouse, log: RunLog) -> bool:
    """Add newly streamed students to Silver; False if the table has to be rebuilt instead."""
    if lake.bronze_batch_root or any(log.status("bronze", t) not in (None, OK) for t in SILVER_INPUTS["alunos"]):
        return False  # an extract outside the lakehouse may change without new file names
    events = read_event_log(spark, lake)
    until = student_growth.held_until(spark, lake, events)
    if until is None:
        return False
    held, arrived = (streamed_students(events.where(part)) for part in (student_growth.ingested() <= until, student_growth.ingested() > until))
    batch, found = read_table(spark, lake.bronze_batch, "alunos"), not arrived.isEmpty()

    def build(_: Observation) -> DataFrame:
        return student_growth.new_students(batch, held, arrived, read_table(spark, lake.bronze_batch, "municipio"))

    def append(df: DataFrame, path: str) -> None:
        (df.write.mode("append").parquet(path) if found else df.write.format("noop").mode("overwrite").save())  # no empty files

    outcome, stage = _measured_write("silver", "alunos", build, lake.silver("alunos"), [lake.bronze("alunos"), lake.event_log], append)
    if outcome.status == OK:  # the table as a whole, as after a rebuild
        outcome.linhas = stage.linhas_saida = read_silver(spark, lake, "alunos").count()
        stage.linhas_entrada = batch.count() + streamed_students(events).count()
    log.record(outcome, stage)
    return True


def read_silver(spark: SparkSession, lake: Lakehouse, table: str) -> DataFrame:
    return spark.read.parquet(lake.silver(table))


class GoldFailure(RuntimeError):
    """A Gold table could not be built or written; the Gold job stops."""


def _plan_facts(base: DataFrame, targets: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Plan the three facts; their target-key checks run side by side."""
    plans = {
        "fato_alfabetizacao_municipio": (gold.fact_municipality, "meta_alfabetizacao_municipio"),
        "fato_alfabetizacao_uf": (gold.fact_state, "meta_alfabetizacao_uf"),
        "fato_alfabetizacao_brasil": (gold.fact_national, "meta_alfabetizacao_brasil"),
    }
    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        futures = {name: pool.submit(fn, base, targets[t]) for name, (fn, t) in plans.items()}
        return {name: f.result() for name, f in futures.items()}


def gold_load(spark: SparkSession, lake: Lakehouse, log: RunLog) -> list[Outcome]:
    """Publish the star schema from Silver; any failure stops the job.

    Silver students are aggregated once into the base aggregate (bounded by
    municipalities x years x networks), which is checkpointed to the shared
    checkpoint folder so the seven writes reuse it without rescanning
    Silver and lose nothing if an executor goes away.  Target keys are
    validated while the facts are planned, before any table is written.
    """
    if any(log.status("silver", t) not in (None, OK) for t in GOLD_INPUTS):
        raise GoldFailure("Gold not run: a Silver input failed or was skipped")
    started = time.perf_counter()
    obs_in = Observation("in-gold")
    students = read_silver(spark, lake, "alunos").observe(obs_in, F.count(F.lit(1)).alias("linhas"))
    base = gold.base_aggregate(students).checkpoint(eager=True)
    rows_in = int(obs_in.get["linhas"])
    facts = _plan_facts(base, {t: read_silver(spark, lake, t) for t in model.TARGET_TABLES})
    tables = {
        "dim_municipio": gold.dim_municipality(base).coalesce(1),
        "dim_rede": gold.dim_network(base).coalesce(1),
        "dim_tempo": gold.dim_year(base).coalesce(1),
        "dim_uf": gold.dim_state(base).coalesce(1),
        **facts,
    }

    shared_seconds = (time.perf_counter() - started) / len(tables)

    def task(name: str, df: DataFrame) -> Task:
        return lambda: _measured_write("gold", name, lambda obs: df, lake.gold(name), [lake.silver("alunos")])

    results = _run_concurrently([task(n, df) for n, df in tables.items()])
    for outcome, stage in results:
        stage.linhas_entrada = rows_in
        if stage.segundos is not None:
            stage.segundos += shared_seconds  # every table carries its share of the common aggregate
        log.record(outcome, stage)
    failed = [o for o, _ in results if o.status != OK]
    if failed:
        raise GoldFailure(f"Gold table {failed[0].tabela} failed: {failed[0].erro}")
    return [o for o, _ in results]


def save_metrics(spark: SparkSession, lake: Lakehouse, log: RunLog) -> DataFrame:
    """Append this run's stage metrics to the metrics table and return them."""
    log.metrics_frame(spark).write.mode("append").parquet(lake.metrics)
    return spark.read.parquet(lake.metrics).where(F.col("execucao") == F.lit(log.execucao))


def batch_run(spark: SparkSession, source_root: str, lake: Lakehouse, log: RunLog | None = None) -> RunLog:
    """Bronze, then Silver, then Gold (only when all its inputs are ok)."""
    log = log or RunLog()
    bronze_batch_load(spark, source_root, lake, log)
    _refresh(spark, lake, log)
    return log


def _refresh(spark: SparkSession, lake: Lakehouse, log: RunLog, extend: bool = False) -> None:
    """Silver, then Gold when all its inputs are ok; metrics are saved even if Gold fails.

    With ``extend``, students that Silver holds already are not written again.
    """
    try:
        extended = extend and _extend_students(spark, lake, log)
        silver_load(spark, lake, log, tuple(t for t in model.SILVER_TABLES if not (extended and t == "alunos")))
        _record_students(spark, lake, log)
        if all(log.status("silver", t) == OK for t in GOLD_INPUTS):
            gold_load(spark, lake, log)
    finally:
        save_metrics(spark, lake, log)


def _record_students(spark: SparkSession, lake: Lakehouse, log: RunLog) -> None:
    """Let a later run extend Silver students, unless files were taken in while they were written."""
    written = [s.linhas_entrada for s in log.stages if (s.camada, s.tabela, s.status) == ("silver", "alunos", OK)]
    if written and not lake.bronze_batch_root:
        events = read_event_log(spark, lake)
        if read_table(spark, lake.bronze_batch, "alunos").count() + streamed_students(events).count() == written[-1]:
            student_growth.record(spark, lake, events)


def streaming_run(spark: SparkSession, inbox: DataFrame, lake: Lakehouse, log: RunLog | None = None) -> RunLog:
    """Drain an inbox stream into an existing lakehouse, then refresh Silver and Gold.

    Made to be run again and again: files that an earlier run took in are
    skipped, and a run without new files publishes the same tables.  Silver
    students are extended by what is new, see :mod:`cartilha.plans.student_growth`,
    and all other tables are written again.  Each run adds a line to the table
    of runs, see :func:`read_runs`.
    """
    log = log or RunLog()
    record_drains(spark, lake, drain(inbox, lake))
    _refresh(spark, lake, log, extend=True)
    _record_run(spark, lake)
    return log


def read_runs(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """What each streaming run took in and published: files, Silver students and municipal facts."""
    return read_parquet_folder(spark, lake.state("execucoes"), RUNS_SCHEMA)


def _record_run(spark: SparkSession, lake: Lakehouse) -> None:
    """Files not yet in an earlier run's line belong to this run, also those of a run that failed."""
    valid = F.col("status") == EVENT_STATUS_OK
    files = read_event_log(spark, lake).agg(F.count_if(valid), F.count_if(~valid)).first()
    earlier = read_runs(spark, lake).agg(F.count("*"), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("arquivos_validos", "arquivos_quarentena"))).first()
    fact = spark.read.parquet(lake.gold("fato_alfabetizacao_municipio"))
    published = fact.agg(F.count("*"), F.coalesce(F.sum("alunos_avaliados"), F.lit(0))).first()
    row = (earlier[0] + 1, files[0] - earlier[1], files[1] - earlier[2], read_silver(spark, lake, "alunos").count(), *published)
    spark.createDataFrame([row], RUNS_SCHEMA).write.mode("append").parquet(lake.state("execucoes"))
