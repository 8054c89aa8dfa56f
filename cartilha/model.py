"""Declarations of the school literacy model.

Everything the jobs need to know about the data lives here: source table
names, declared schemas, code lists of the lookups, the measures of the
facts and the years that have a target column.  Operators stay generic and
take these declarations as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Source tables delivered by the warehouse extract (Bronze batch inputs).
BATCH_TABLES = (
    "alunos",
    "municipio",
    "uf",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
)
# The inbox of student event files, one record per file.
EVENT_TABLE = "eventos_alunos"
# Event files that operators sent again, each naming the inbox file it replaces.
RESENT_TABLE = "eventos_reenviados"
# Bronze table holding the parsed, valid event files.
STREAM_TABLE = "alunos_streaming"
TARGET_TABLES = (
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
)

ALUNOS_SCHEMA = T.StructType(
    [
        T.StructField("ano", T.LongType()),
        T.StructField("id_municipio", T.StringType()),
        T.StructField("id_escola", T.StringType()),
        T.StructField("id_aluno", T.StringType()),
        T.StructField("caderno", T.StringType()),
        T.StructField("serie", T.StringType()),
        T.StructField("rede", T.StringType()),
        T.StructField("presenca", T.StringType()),
        T.StructField("preenchimento_caderno", T.StringType()),
        T.StructField("proficiencia", T.DoubleType()),
        T.StructField("peso_aluno", T.DoubleType()),
        T.StructField("alfabetizado", T.StringType()),
    ]
)
STUDENT_COLUMNS = tuple(f.name for f in ALUNOS_SCHEMA.fields)

# One record per event file: its name, arrival time and UTF-8 text.
EVENT_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("arquivo", T.StringType()),
        T.StructField("chegada", T.TimestampType()),
        T.StructField("conteudo", T.StringType()),
    ]
)

TARGET_YEARS = tuple(range(2024, 2031))
TARGET_COLUMNS = tuple(f"meta_alfabetizacao_{y}" for y in TARGET_YEARS)

# School network codes and labels, as the network lookup delivers them.
NETWORK_LABELS = {
    0: "Total (Federal, Estadual, Municipal, Privada)",
    1: "Federal",
    2: "Estadual",
    3: "Municipal",
    4: "Privada",
    5: "Pública (Estadual e Municipal)",
    6: "Pública (Federal, Estadual e Municipal)",
}

# Flag lookups: source column -> {code text: label}.
FLAG_LABELS = {
    "presenca": {"0": "Ausente", "1": "Presente"},
    "alfabetizado": {"0": "Aluno não-alfabetizado", "1": "Aluno alfabetizado"},
    "preenchimento_caderno": {"0": "Prova não preenchida", "1": "Prova preenchida"},
}

LITERATE = FLAG_LABELS["alfabetizado"]["1"]
NOT_LITERATE = FLAG_LABELS["alfabetizado"]["0"]
PRESENT = FLAG_LABELS["presenca"]["1"]
COMPLETED = FLAG_LABELS["preenchimento_caderno"]["1"]

# Score at or above which a student counts as literate.
LITERACY_CUTOFF = 200.0

# Counts of the literacy facts: output name -> (source column, label counted).
# ``None`` as label means "rows with a non-null value" (the denominator).
COUNT_MEASURES = (
    ("alunos_avaliados", "id_aluno", None),
    ("alunos_alfabetizados", "alfabetizado", LITERATE),
    ("alunos_presentes", "presenca", PRESENT),
    ("provas_preenchidas", "preenchimento_caderno", COMPLETED),
)
COUNT_COLUMNS = tuple(m[0] for m in COUNT_MEASURES)
# Rate column -> numerator count; every rate is divided by alunos_avaliados.
RATE_MEASURES = (
    ("taxa_alfabetizacao", "alunos_alfabetizados"),
    ("taxa_presenca", "alunos_presentes"),
    ("taxa_preenchimento", "provas_preenchidas"),
)
RATE_COLUMNS = tuple(r[0] for r in RATE_MEASURES)
DENOMINATOR = "alunos_avaliados"

# Grains of the three facts and the Gold table each one is written to.
MUNICIPAL_GRAIN = ("ano", "id_municipio", "ID_Rede")
STATE_GRAIN = ("ano", "UF", "ID_Rede")
NATIONAL_GRAIN = ("ano", "ID_Rede")

GOLD_TABLES = (
    "dim_municipio",
    "dim_rede",
    "dim_tempo",
    "dim_uf",
    "fato_alfabetizacao_municipio",
    "fato_alfabetizacao_uf",
    "fato_alfabetizacao_brasil",
)
SILVER_TABLES = (
    "alunos",
    "municipio",
    "uf",
    "meta_alfabetizacao_municipio",
    "meta_alfabetizacao_uf",
    "meta_alfabetizacao_brasil",
)
