"""Analyses over the literacy facts and Silver students.

Each function takes DataFrames (facts, dimensions, Silver tables) and
returns a DataFrame.  Facts are small (bounded by places x years x
networks), so windows over them are cheap; analyses over Silver students
aggregate first with map-side partial aggregation, so a municipality that
holds a large share of the students never lands in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartilha import model
from cartilha.functions.numeric import nan_to_null, percentage
from cartilha.functions.text import strip_unicode
from cartilha.operators.indicators import count_expressions, rollup_counts, with_rates


def target_gap(fact: DataFrame, grain: tuple[str, ...]) -> DataFrame:
    """Rate minus target, and whether the target was reached, where both exist."""
    both = fact.where(F.col("taxa_alfabetizacao").isNotNull() & F.col("meta").isNotNull())
    return both.select(
        *grain,
        "taxa_alfabetizacao",
        "meta",
        (F.col("taxa_alfabetizacao") - F.col("meta")).alias("diferenca"),
        (F.col("taxa_alfabetizacao") >= F.col("meta")).alias("atingiu"),
    )


def municipalities_below_target(gap_municipal: DataFrame, dim_municipio: DataFrame) -> DataFrame:
    """Per year, state and network: municipalities with a target and those below it."""
    states = dim_municipio.select("id_municipio", "UF").dropDuplicates(["id_municipio"])
    joined = gap_municipal.join(states, "id_municipio", "left")
    agg = joined.groupBy("ano", "UF", "ID_Rede").agg(
        F.count(F.lit(1)).alias("com_meta"),
        F.count_if(~F.col("atingiu")).alias("abaixo"),
    )
    return agg.withColumn("pct_abaixo", percentage("abaixo", "com_meta"))


def literacy_by_school(students: DataFrame) -> DataFrame:
    """Counts and rates per year, school and network, with the school's municipality."""
    known = students.dropna(subset=["ano", "id_escola", "ID_Rede"])
    agg = known.groupBy("ano", "id_escola", "ID_Rede").agg(
        F.min("id_municipio").alias("id_municipio"), *count_expressions()
    )
    return with_rates(agg).select(
        "ano", "id_escola", "ID_Rede", "id_municipio", *model.COUNT_COLUMNS, *model.RATE_COLUMNS
    )


def literacy_by_grade(students: DataFrame) -> DataFrame:
    """National counts and rates per year, grade and network."""
    known = students.withColumn("serie", strip_unicode("serie")).dropna(subset=["ano", "serie", "ID_Rede"])
    agg = known.groupBy("ano", "serie", "ID_Rede").agg(*count_expressions())
    return with_rates(agg).select("ano", "serie", "ID_Rede", *model.COUNT_COLUMNS, *model.RATE_COLUMNS)


def literacy_by_region(fact_state: DataFrame, silver_states: DataFrame) -> DataFrame:
    """State counts summed per year, region and network; rates from the sums."""
    regions = silver_states.select(F.col("sigla").alias("UF"), "regiao").dropDuplicates(["UF"])
    joined = fact_state.join(regions, "UF", "inner")
    agg = rollup_counts(joined, ("ano", "regiao", "ID_Rede"))
    return with_rates(agg).select("ano", "regiao", "ID_Rede", *model.COUNT_COLUMNS, *model.RATE_COLUMNS)


def literacy_trend(fact_municipal: DataFrame) -> DataFrame:
    """Change of the literacy rate against the previous year that has a fact."""
    w = Window.partitionBy("id_municipio", "ID_Rede").orderBy("ano")
    prev = fact_municipal.select(
        "ano",
        "id_municipio",
        "ID_Rede",
        "taxa_alfabetizacao",
        F.lag("ano").over(w).alias("ano_anterior"),
        F.lag("taxa_alfabetizacao").over(w).alias("taxa_anterior"),
    )
    return prev.where(F.col("ano_anterior").isNotNull()).withColumn(
        "variacao", F.col("taxa_alfabetizacao") - F.col("taxa_anterior")
    )


def state_ranking(fact_state: DataFrame) -> DataFrame:
    """Rank of each state's literacy rate within year and network (ties share)."""
    w = Window.partitionBy("ano", "ID_Rede").orderBy(F.col("taxa_alfabetizacao").desc())
    rated = fact_state.where(F.col("taxa_alfabetizacao").isNotNull())
    return rated.select(
        "ano", "ID_Rede", "UF", "taxa_alfabetizacao", F.rank().over(w).cast("int").alias("posicao")
    )


def top_municipalities(fact_municipal: DataFrame, top_n: int = 10, min_assessed: int = 30) -> DataFrame:
    """The ``top_n`` municipalities by literacy rate per year and network.

    Only municipalities with at least ``min_assessed`` assessed students
    compete.  The window keeps a running top-n per partition, so no group
    is ever sorted whole on one task.
    """
    w = Window.partitionBy("ano", "ID_Rede").orderBy(
        F.col("taxa_alfabetizacao").desc_nulls_last(),
        F.col("alunos_avaliados").desc(),
        F.col("id_municipio").asc(),
    )
    eligible = fact_municipal.where(F.col("alunos_avaliados") >= F.lit(min_assessed))
    ranked = eligible.withColumn("posicao", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("posicao") <= F.lit(top_n)).select(
        "ano", "ID_Rede", "posicao", "id_municipio", "alunos_avaliados", "taxa_alfabetizacao"
    )


def proficiency_quantiles(students: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of scores per year and state.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), merged across partitions; no group is sorted whole.
    """
    scored = students.withColumn("proficiencia", nan_to_null("proficiencia")).dropna(
        subset=["ano", "UF", "proficiencia"]
    )
    return scored.groupBy("ano", "UF").agg(
        F.count(F.lit(1)).alias("notas"),
        F.percentile_approx("proficiencia", 0.5, accuracy).alias("mediana"),
        F.percentile_approx("proficiencia", 0.9, accuracy).alias("p90"),
    )


def literacy_flag_audit(students: DataFrame, cutoff: float = model.LITERACY_CUTOFF) -> DataFrame:
    """Per year: scored rows, and those whose literacy label disagrees with the score."""
    scored = students.where(nan_to_null("proficiencia").isNotNull())
    expected = F.when(F.col("proficiencia") >= F.lit(cutoff), F.lit(model.LITERATE)).otherwise(
        F.lit(model.NOT_LITERATE)
    )
    return scored.groupBy("ano").agg(
        F.count(F.lit(1)).alias("com_nota"),
        F.count_if(~F.col("alfabetizado").eqNullSafe(expected)).alias("divergentes"),
    )


VALID_CODES = {
    "rede": tuple(str(k) for k in model.NETWORK_LABELS),
    "presenca": ("0", "1"),
    "preenchimento_caderno": ("0", "1"),
    "alfabetizado": ("0", "1"),
}


def unknown_codes(students: DataFrame) -> DataFrame:
    """Coded values (trimmed) that miss their lookup, with the rows carrying each.

    The four coded columns are unpivoted into (column, value) pairs and only
    the misses are grouped, with partial aggregation before the shuffle.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("coluna"), strip_unicode(c).alias("valor")) for c in VALID_CODES]
    )
    long = students.select(F.inline(pairs))
    miss = None
    for c, codes in VALID_CODES.items():
        term = (F.col("coluna") == F.lit(c)) & (F.col("valor").isNull() | ~F.col("valor").isin(*codes))
        miss = term if miss is None else miss | term
    return long.where(miss).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("linhas"))


def unmatched_municipalities(students: DataFrame, municipios: DataFrame) -> DataFrame:
    """Municipality codes used by students but absent from the register."""
    codes = students.select(strip_unicode("id_municipio").alias("id_municipio")).where(
        F.col("id_municipio").isNotNull()
    )
    per_code = codes.groupBy("id_municipio").agg(F.count(F.lit(1)).alias("linhas"))
    register = municipios.select(strip_unicode("municipio_id").alias("id_municipio")).distinct()
    return per_code.join(register, "id_municipio", "left_anti")


def conflicting_student_records(students: DataFrame) -> DataFrame:
    """Student ids held by two or more Silver rows, with rows and distinct years."""
    ids = students.where(F.col("id_aluno").isNotNull())
    agg = ids.groupBy("id_aluno").agg(
        F.count(F.lit(1)).alias("linhas"), F.count_distinct("ano").alias("anos")
    )
    return agg.where(F.col("linhas") >= 2)


def rollup_consistency(fact_mun: DataFrame, fact_uf: DataFrame, fact_br: DataFrame) -> DataFrame:
    """Per year and network: do the three facts' counts agree?"""
    keys = ["ano", "ID_Rede"]

    def sums(df: DataFrame, suffix: str) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(f"{c}_{suffix}") for c in model.COUNT_COLUMNS])

    mun, uf, br = sums(fact_mun, "m"), sums(fact_uf, "u"), sums(fact_br, "b")
    joined = mun.join(uf, keys, "full").join(br, keys, "full")
    agree = F.lit(True)
    for c in model.COUNT_COLUMNS:
        m, u, b = F.col(f"{c}_m"), F.col(f"{c}_u"), F.col(f"{c}_b")
        agree = agree & F.coalesce(m.isNotNull() & u.isNotNull() & b.isNotNull() & (m == u) & (u == b), F.lit(False))
    return joined.select(
        *keys,
        F.col("alunos_avaliados_m").alias("avaliados_municipio"),
        F.col("alunos_avaliados_u").alias("avaliados_uf"),
        F.col("alunos_avaliados_b").alias("avaliados_brasil"),
        agree.alias("confere"),
    )


def rates_above_100(fact_municipal: DataFrame) -> DataFrame:
    over = None
    for c in model.RATE_COLUMNS:
        term = F.coalesce(F.col(c) > F.lit(100.0), F.lit(False))
        over = term if over is None else over | term
    return fact_municipal.where(over).select("ano", "id_municipio", "ID_Rede", *model.RATE_COLUMNS)


def target_coverage(fact_mun: DataFrame, fact_uf: DataFrame, fact_br: DataFrame) -> DataFrame:
    """Per level and year: fact rows and those that have a target."""
    parts = []
    for level, df in (("municipio", fact_mun), ("uf", fact_uf), ("brasil", fact_br)):
        parts.append(
            df.groupBy("ano").agg(
                F.count(F.lit(1)).alias("fatos"), F.count("meta").alias("com_meta")
            ).select(F.lit(level).alias("nivel"), "ano", "fatos", "com_meta")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def literacy_by_booklet(students: DataFrame) -> DataFrame:
    """Counts, rates and mean score per year, test booklet (in upper case) and network."""
    keys = ["ano", "caderno", "ID_Rede"]
    known = students.withColumn("caderno", F.upper("caderno")).dropna(subset=keys)
    agg = known.groupBy(*keys).agg(*count_expressions(), F.avg("proficiencia").alias("proficiencia_media"))
    return with_rates(agg).select(*keys, *model.COUNT_COLUMNS, *model.RATE_COLUMNS, "proficiencia_media")


def state_code_mismatches(students: DataFrame, silver_municipios: DataFrame, silver_states: DataFrame) -> DataFrame:
    """Municipalities whose state is missing or contradicts their code, with the student rows affected.

    The first two characters of a municipality's code are its state's code.
    """
    by_code = silver_states.groupBy(F.col("id_uf").cast("string").alias("prefixo")).agg(F.min("sigla").alias("UF_esperada"))
    register = silver_municipios.select("municipio_id", F.col("uf").alias("UF"), F.substring("municipio_id", 1, 2).alias("prefixo"))
    wrong = register.join(by_code, "prefixo", "left").where(~F.coalesce(F.col("UF") == F.col("UF_esperada"), F.lit(False)))
    per_place = students.groupBy(F.col("id_municipio").alias("municipio_id")).agg(F.count(F.lit(1)).alias("alunos"))
    counted = wrong.join(per_place, "municipio_id", "left")
    return counted.select("municipio_id", "UF", "UF_esperada", F.coalesce("alunos", F.lit(0)).cast("bigint").alias("alunos"))


def revised_facts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Municipal facts that are new or changed in any count between two versions (counts and rates)."""
    keys = list(model.MUNICIPAL_GRAIN)
    old = before.select(*keys, *(F.col(c).alias(f"{c}_antes") for c in (*model.COUNT_COLUMNS, "taxa_alfabetizacao")))
    both = after.join(old, keys, "left")
    new = F.col("alunos_avaliados_antes").isNull()
    same = F.lit(True)
    for c in model.COUNT_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_antes"))
    return both.where(~same).select(
        *keys,
        F.when(new, "novo").otherwise("alterado").alias("situacao"),
        F.col("alunos_avaliados_antes").alias("avaliados_antes"),
        F.col("alunos_avaliados").alias("avaliados_depois"),
        F.col("taxa_alfabetizacao_antes").alias("taxa_antes"),
        F.col("taxa_alfabetizacao").alias("taxa_depois"),
        (F.col("taxa_alfabetizacao") - F.col("taxa_alfabetizacao_antes")).alias("variacao"),
    )


def target_trajectory(fact_municipal: DataFrame, targets: DataFrame) -> DataFrame:
    """Gap to each later year's target if the last observed yearly change of the rate continues."""
    place = ["id_municipio", "ID_Rede"]
    latest_first = Window.partitionBy(*place).orderBy(F.col("ano").desc())
    rated = fact_municipal.where(F.col("taxa_alfabetizacao").isNotNull()).select(
        *place,
        F.col("ano").alias("ano_base"),
        "taxa_alfabetizacao",
        F.lead("ano").over(latest_first).alias("ano_anterior"),
        F.lead("taxa_alfabetizacao").over(latest_first).alias("taxa_anterior"),
        F.row_number().over(latest_first).alias("ordem"),
    )
    change = (F.col("taxa_alfabetizacao") - F.col("taxa_anterior")) / (F.col("ano_base") - F.col("ano_anterior"))
    base = rated.where("ordem = 1 and ano_anterior is not null").withColumn("variacao_anual", change)
    series = target_series(targets, model.MUNICIPAL_GRAIN).withColumnRenamed("ano", "ano_base")
    later = base.join(series, [*place, "ano_base"]).where(F.col("ano_meta") > F.col("ano_base"))
    projected = F.col("taxa_alfabetizacao") + F.col("variacao_anual") * (F.col("ano_meta") - F.col("ano_base"))
    return later.withColumn("taxa_projetada", projected).select(
        *place, "ano_meta", "ano_base", "taxa_alfabetizacao", "variacao_anual", "taxa_projetada", "meta",
        (F.col("taxa_projetada") - F.col("meta")).alias("diferenca"),
    )


def weighted_literacy(students: DataFrame) -> DataFrame:
    """Literacy rate per year, state and network by sampling weight, with its standard error.

    Schools are the sampled clusters.  Students are summed per school first,
    so the second pass, which needs the state's rate, reads schools only.
    """
    group = ["ano", "UF", "ID_Rede"]
    rated = students.dropna(subset=[*group, "id_escola", "alfabetizado"]).where(F.col("peso_aluno") > 0)
    literate = F.when(F.col("alfabetizado") == model.LITERATE, F.col("peso_aluno")).otherwise(0.0)
    schools = rated.groupBy(*group, "id_escola").agg(
        F.count(F.lit(1)).alias("linhas"), F.sum("peso_aluno").alias("peso"), F.sum(literate).alias("peso_alfabetizado")
    )
    totals = schools.groupBy(*group).agg(
        F.sum("linhas").alias("alunos"),
        F.count(F.lit(1)).alias("escolas"),
        F.sum("peso").alias("total"),
        (F.sum("peso_alfabetizado") / F.sum("peso")).alias("p"),
    )
    off = F.col("peso_alfabetizado") - F.col("p") * F.col("peso")
    spread = schools.join(totals.select(*group, "p"), group).groupBy(*group).agg(F.sum(off * off).alias("quadrados"))
    clusters = F.col("escolas")
    error = 100 * F.sqrt(clusters / (clusters - 1) * F.col("quadrados")) / F.col("total")
    return totals.join(spread, group).select(
        *group, "alunos", "escolas", (100 * F.col("p")).alias("taxa_ponderada"), F.when(clusters > 1, error).alias("erro_padrao")
    )


def target_series(targets: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Yearly targets in long form: one row per target row and target year with a value.

    Rows whose network is unknown are left out, as they can never meet a fact.
    """
    known = targets.dropna(subset=list(keys))
    long = known.unpivot(list(keys), list(model.TARGET_COLUMNS), "coluna", "meta")
    return long.where(F.col("meta").isNotNull()).select(
        *keys,
        F.substring("coluna", -4, 4).cast("bigint").alias("ano_meta"),
        "meta",
    )
