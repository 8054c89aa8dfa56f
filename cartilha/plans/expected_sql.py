"""Expected results as DuckDB SQL, for the jobs whose result SQL can state.

Each constant is a complete query over the source tables, registered as
views under their own names (``alunos``, ``eventos_alunos``, ``municipio``,
``uf`` and the three ``meta_alfabetizacao_*`` tables).  Tests run them in
DuckDB and compare with the Spark jobs of the same name.  Shared steps are
written once as CTE fragments and composed, so every constant reads the
same way as the job it checks: parse events, union, clean, decode, enrich,
aggregate.
"""

from __future__ import annotations

from cartilha import model
from cartilha.functions.text import UNICODE_WHITESPACE

# The Unicode white-space set as a DuckDB string expression.
WS = "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


def _t(col: str) -> str:
    return f"trim({col}, {WS})"


def _text_field(name: str) -> str:
    kind = f"json_type(conteudo, '$.{name}')"
    return (
        f"CASE WHEN {kind} IN ('VARCHAR', 'BIGINT', 'UBIGINT') "
        f"THEN json_extract_string(conteudo, '$.{name}') END AS {name}"
    )


def _long_field(name: str) -> str:
    kind = f"json_type(conteudo, '$.{name}')"
    return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(conteudo, '$.{name}') AS BIGINT) END AS {name}"


def _double_field(name: str) -> str:
    kind = f"json_type(conteudo, '$.{name}')"
    return f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(conteudo, '$.{name}') AS DOUBLE) END AS {name}"


def _field(f) -> str:
    kind = f.dataType.simpleString()
    if kind == "bigint":
        return _long_field(f.name)
    if kind == "double":
        return _double_field(f.name)
    return _text_field(f.name)


COLS = ", ".join(model.STUDENT_COLUMNS)
FIELDS = ",\n    ".join(_field(f) for f in model.ALUNOS_SCHEMA.fields)


def _label_case(col: str, mapping: dict, default: str = "NULL") -> str:
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"CASE {col} {whens} ELSE {default} END"


NETWORK_CODE_TEXT = {str(k): v for k, v in model.NETWORK_LABELS.items()}
LABEL_TO_CODE = {v: str(k) for k, v in model.NETWORK_LABELS.items()}


def _label_to_id(col: str) -> str:
    whens = " ".join(f"WHEN '{v}' THEN {k}" for k, v in model.NETWORK_LABELS.items())
    return f"CAST(CASE {col} {whens} END AS BIGINT)"


def _code_to_id(col: str) -> str:
    whens = " ".join(f"WHEN '{k}' THEN {k}" for k in model.NETWORK_LABELS)
    return f"CAST(CASE {col} {whens} END AS BIGINT)"


def _nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


# --- fragments -----------------------------------------------------------

EVENT_STATUS = f"""
ev_status AS (
  SELECT arquivo, chegada, conteudo,
    CASE WHEN conteudo IS NULL OR length({_t('conteudo')}) = 0 THEN 'empty'
         WHEN NOT json_valid(conteudo) THEN 'invalid_json'
         WHEN json_type(conteudo) <> 'OBJECT' THEN 'not_object'
         ELSE 'ok' END AS status
  FROM eventos_alunos)"""

EVENT_ROWS = f"""
{EVENT_STATUS},
ev_ok AS (SELECT * FROM ev_status WHERE status = 'ok'),
ev_rows AS (
  SELECT arquivo, chegada,
    {FIELDS}
  FROM ev_ok)"""

UNION_ROWS = f"""
{EVENT_ROWS},
uni AS (
  SELECT {COLS} FROM alunos
  UNION ALL
  SELECT ano, id_municipio, id_escola, id_aluno, caderno, serie,
    {_label_case(_t('rede'), LABEL_TO_CODE, 'rede')} AS rede,
    presenca, preenchimento_caderno, proficiencia, peso_aluno, alfabetizado
  FROM ev_rows)"""

MUNICIPIO_KEYED = f"""
mun AS (SELECT {_t('municipio_id')} AS mun_key, Municipio, UF FROM municipio)"""

_CLEAN_STUDENT = ", ".join(
    _nan(c) + f" AS {c}" if c in ("proficiencia", "peso_aluno") else f"{_t(c)} AS {c}" if c != "ano" else c
    for c in model.STUDENT_COLUMNS
)

SILVER_STUDENTS = f"""
{UNION_ROWS},
{MUNICIPIO_KEYED},
cln AS (SELECT DISTINCT {_CLEAN_STUDENT} FROM uni),
sa AS (
  SELECT c.ano, c.id_municipio, c.id_escola, c.id_aluno, c.caderno, c.serie,
    {_label_case('c.presenca', model.FLAG_LABELS['presenca'])} AS presenca,
    {_label_case('c.preenchimento_caderno', model.FLAG_LABELS['preenchimento_caderno'])} AS preenchimento_caderno,
    c.proficiencia, c.peso_aluno,
    {_label_case('c.alfabetizado', model.FLAG_LABELS['alfabetizado'])} AS alfabetizado,
    {_code_to_id('c.rede')} AS ID_Rede,
    {_label_case('c.rede', NETWORK_CODE_TEXT)} AS Rede,
    m.Municipio, m.UF
  FROM cln c LEFT JOIN mun m ON c.id_municipio = m.mun_key)"""

_METAS = ", ".join(f"{_nan(c)} AS {c}" for c in model.TARGET_COLUMNS)
_META_COLS = ", ".join(model.TARGET_COLUMNS)

SILVER_META_MUNICIPIO = f"""
{MUNICIPIO_KEYED},
smm0 AS (SELECT DISTINCT ano, {_t('id_municipio')} AS id_municipio, {_t('rede')} AS Rede, {_METAS}
         FROM meta_alfabetizacao_municipio),
smm AS (SELECT t.ano, t.id_municipio, t.Rede, {', '.join('t.' + c for c in model.TARGET_COLUMNS)},
          {_label_to_id('t.Rede')} AS ID_Rede, m.Municipio, m.UF
        FROM smm0 t LEFT JOIN mun m ON t.id_municipio = m.mun_key)"""

SILVER_META_UF = f"""
smu0 AS (SELECT DISTINCT ano, {_t('sigla_uf')} AS sigla_uf, {_t('rede')} AS Rede, {_METAS}
         FROM meta_alfabetizacao_uf),
smu AS (SELECT t.ano, t.Rede, {', '.join('t.' + c for c in model.TARGET_COLUMNS)},
          {_label_to_id('t.Rede')} AS ID_Rede, CAST(u.id_uf AS BIGINT) AS id_uf, u.sigla AS UF, u.nome AS Nome_UF, u.regiao
        FROM smu0 t LEFT JOIN uf u ON t.sigla_uf = u.sigla)"""

SILVER_META_BRASIL = f"""
smb0 AS (SELECT DISTINCT ano, {_t('rede')} AS Rede, {_METAS} FROM meta_alfabetizacao_brasil),
smb AS (SELECT ano, Rede, {_META_COLS}, {_label_to_id('Rede')} AS ID_Rede FROM smb0)"""


def _rate(num: str, den: str = "alunos_avaliados") -> str:
    return f"CASE WHEN {den} > 0 THEN round_even(CAST({num} AS DOUBLE) * 100 / {den} * 100, 0) / 100 END"


RATES = ",\n    ".join(f"{_rate(num)} AS {rate}" for rate, num in model.RATE_MEASURES)
COUNTS = ", ".join(model.COUNT_COLUMNS)
SUM_COUNTS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in model.COUNT_COLUMNS)
COUNT_EXPRS = f"""count(id_aluno) AS alunos_avaliados,
    count(*) FILTER (WHERE alfabetizado = '{model.LITERATE}') AS alunos_alfabetizados,
    count(*) FILTER (WHERE presenca = '{model.PRESENT}') AS alunos_presentes,
    count(*) FILTER (WHERE preenchimento_caderno = '{model.COMPLETED}') AS provas_preenchidas"""


def _meta_case(alias: str) -> str:
    whens = " ".join(f"WHEN {y} THEN {alias}.{c}" for y, c in zip(model.TARGET_YEARS, model.TARGET_COLUMNS))
    return f"CASE f.ano {whens} END"


MUNICIPAL_COUNTS = f"""
cm AS (
  SELECT ano, id_municipio, UF, ID_Rede,
    {COUNT_EXPRS}
  FROM sa
  WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND UF IS NOT NULL AND ID_Rede IS NOT NULL AND Rede IS NOT NULL
  GROUP BY ano, id_municipio, UF, ID_Rede),
cu AS (SELECT ano, UF, ID_Rede, {SUM_COUNTS} FROM cm GROUP BY ano, UF, ID_Rede),
cb AS (SELECT ano, ID_Rede, {SUM_COUNTS} FROM cu GROUP BY ano, ID_Rede)"""

FACTS = f"""
{SILVER_STUDENTS},
{SILVER_META_MUNICIPIO.replace(MUNICIPIO_KEYED + ',', '', 1)},
{SILVER_META_UF},
{SILVER_META_BRASIL},
{MUNICIPAL_COUNTS},
fm AS (
  SELECT f.ano, f.id_municipio, f.ID_Rede, {', '.join('f.' + c for c in model.COUNT_COLUMNS)},
    {RATES},
    {_meta_case('t')} AS meta
  FROM cm f LEFT JOIN (SELECT * FROM smm WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND ID_Rede IS NOT NULL) t
    ON f.ano = t.ano AND f.id_municipio = t.id_municipio AND f.ID_Rede = t.ID_Rede),
fu AS (
  SELECT f.ano, f.UF, f.ID_Rede, {', '.join('f.' + c for c in model.COUNT_COLUMNS)},
    {RATES},
    {_meta_case('t')} AS meta
  FROM cu f LEFT JOIN (SELECT * FROM smu WHERE ano IS NOT NULL AND UF IS NOT NULL AND ID_Rede IS NOT NULL) t
    ON f.ano = t.ano AND f.UF = t.UF AND f.ID_Rede = t.ID_Rede),
fb AS (
  SELECT f.ano, f.ID_Rede, {', '.join('f.' + c for c in model.COUNT_COLUMNS)},
    {RATES},
    {_meta_case('t')} AS meta
  FROM cb f LEFT JOIN (SELECT * FROM smb WHERE ano IS NOT NULL AND ID_Rede IS NOT NULL) t
    ON f.ano = t.ano AND f.ID_Rede = t.ID_Rede)"""


def _with(body: str, select: str) -> str:
    return f"WITH {body.strip()}\n{select.strip()}\n"


# --- expected result of each job ------------------------------------------

SOURCE_TABLE_SCAN = f"SELECT {COLS} FROM alunos"

DISTINCT_STUDENT_ROWS = (
    "SELECT DISTINCT "
    + ", ".join(_nan(c) + f" AS {c}" if c in ("proficiencia", "peso_aluno") else c for c in model.STUDENT_COLUMNS)
    + " FROM alunos"
)

STRIPPED_STUDENT_ROWS = (
    "SELECT " + ", ".join(f"{_t(c)} AS {c}" if c not in ("ano", "proficiencia", "peso_aluno") else c for c in model.STUDENT_COLUMNS)
    + " FROM alunos"
)

RECOMPUTED_LITERACY_FLAG = f"""
SELECT id_aluno, proficiencia,
  CAST(CASE WHEN proficiencia IS NULL OR isnan(proficiencia) THEN NULL
            WHEN proficiencia >= {model.LITERACY_CUTOFF} THEN 1 ELSE 0 END AS INTEGER) AS alfabetizado_calc
FROM alunos"""

EVENT_DOCUMENTS = _with(
    EVENT_ROWS,
    f"SELECT s.arquivo, {', '.join('r.' + c for c in model.STUDENT_COLUMNS)}, s.status = 'ok' AS valido "
    "FROM ev_status s LEFT JOIN ev_rows r ON s.arquivo = r.arquivo",
)

EVENT_FILE_STATUS = _with(EVENT_STATUS, "SELECT arquivo, chegada, status FROM ev_status")

INGESTED_EVENT_ROWS = _with(EVENT_ROWS, f"SELECT arquivo, {COLS} FROM ev_rows")

BATCH_PLUS_STREAM_ROWS = _with(UNION_ROWS, f"SELECT {COLS} FROM uni")

STREAMED_ID_OVERLAP = _with(
    EVENT_ROWS,
    """SELECT count(*) AS streamed_rows,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM alunos a WHERE a.id_aluno IS NOT DISTINCT FROM r.id_aluno)) AS overlapping_rows
FROM ev_rows r""",
)

SILVER_STUDENT_ROWS = _with(SILVER_STUDENTS, "SELECT * FROM sa")
SILVER_MUNICIPAL_TARGETS = _with(SILVER_META_MUNICIPIO, "SELECT * FROM smm")
SILVER_STATE_TARGETS = _with(SILVER_META_UF, "SELECT * FROM smu")
SILVER_NATIONAL_TARGETS = _with(SILVER_META_BRASIL, "SELECT * FROM smb")
SILVER_MUNICIPALITIES = f"SELECT DISTINCT {_t('municipio_id')} AS municipio_id, {_t('Municipio')} AS municipio, {_t('UF')} AS uf FROM municipio"
SILVER_STATES = f"SELECT DISTINCT id_uf, {_t('sigla')} AS sigla, {_t('nome')} AS nome, {_t('regiao')} AS regiao FROM uf"

MUNICIPAL_FACT = _with(FACTS, "SELECT * FROM fm")
STATE_FACT = _with(FACTS, "SELECT * FROM fu")
NATIONAL_FACT = _with(FACTS, "SELECT * FROM fb")

MUNICIPALITY_DIMENSION = _with(SILVER_STUDENTS, "SELECT DISTINCT id_municipio, Municipio, UF FROM sa")
NETWORK_DIMENSION = _with(SILVER_STUDENTS, "SELECT DISTINCT ID_Rede, Rede FROM sa")
YEAR_DIMENSION = _with(SILVER_STUDENTS, "SELECT DISTINCT ano FROM sa")
STATE_DIMENSION = _with(SILVER_STUDENTS, "SELECT DISTINCT UF FROM sa")


def _gap(fact: str, keys: str) -> str:
    return _with(
        FACTS,
        f"SELECT {keys}, taxa_alfabetizacao, meta, taxa_alfabetizacao - meta AS diferenca, taxa_alfabetizacao >= meta AS atingiu "
        f"FROM {fact} WHERE taxa_alfabetizacao IS NOT NULL AND meta IS NOT NULL",
    )


MUNICIPAL_TARGET_GAP = _gap("fm", "ano, id_municipio, ID_Rede")
STATE_TARGET_GAP = _gap("fu", "ano, UF, ID_Rede")
NATIONAL_TARGET_GAP = _gap("fb", "ano, ID_Rede")

MUNICIPALITIES_BELOW_TARGET = _with(
    FACTS,
    f"""SELECT g.ano, d.UF, g.ID_Rede, count(*) AS com_meta, count(*) FILTER (WHERE g.taxa_alfabetizacao < g.meta) AS abaixo,
  round_even(CAST(count(*) FILTER (WHERE g.taxa_alfabetizacao < g.meta) AS DOUBLE) * 100 / count(*) * 100, 0) / 100 AS pct_abaixo
FROM (SELECT * FROM fm WHERE taxa_alfabetizacao IS NOT NULL AND meta IS NOT NULL) g
LEFT JOIN (SELECT DISTINCT id_municipio, UF FROM sa) d ON g.id_municipio = d.id_municipio
GROUP BY g.ano, d.UF, g.ID_Rede""",
)

SCHOOL_LITERACY = _with(
    SILVER_STUDENTS,
    f"""SELECT ano, id_escola, ID_Rede, id_municipio, {COUNTS},
    {RATES}
FROM (SELECT ano, id_escola, ID_Rede, min(id_municipio) AS id_municipio, {COUNT_EXPRS}
      FROM sa WHERE ano IS NOT NULL AND id_escola IS NOT NULL AND ID_Rede IS NOT NULL
      GROUP BY ano, id_escola, ID_Rede)""",
)

GRADE_LITERACY = _with(
    SILVER_STUDENTS,
    f"""SELECT ano, serie, ID_Rede, {COUNTS},
    {RATES}
FROM (SELECT ano, serie, ID_Rede, {COUNT_EXPRS}
      FROM sa WHERE ano IS NOT NULL AND serie IS NOT NULL AND ID_Rede IS NOT NULL
      GROUP BY ano, serie, ID_Rede)""",
)

REGION_LITERACY = _with(
    FACTS,
    f"""SELECT ano, regiao, ID_Rede, {COUNTS},
    {RATES}
FROM (SELECT f.ano, r.regiao, f.ID_Rede, {SUM_COUNTS}
      FROM fu f JOIN (SELECT DISTINCT {_t('sigla')} AS sigla, {_t('regiao')} AS regiao FROM uf) r ON f.UF = r.sigla
      GROUP BY f.ano, r.regiao, f.ID_Rede)""",
)

MUNICIPAL_LITERACY_TREND = _with(
    FACTS,
    """SELECT * , taxa_alfabetizacao - taxa_anterior AS variacao FROM (
  SELECT ano, id_municipio, ID_Rede, taxa_alfabetizacao,
    lag(ano) OVER w AS ano_anterior, lag(taxa_alfabetizacao) OVER w AS taxa_anterior
  FROM fm WINDOW w AS (PARTITION BY id_municipio, ID_Rede ORDER BY ano)) WHERE ano_anterior IS NOT NULL""",
)

STATE_RANKING = _with(
    FACTS,
    """SELECT ano, ID_Rede, UF, taxa_alfabetizacao,
  CAST(rank() OVER (PARTITION BY ano, ID_Rede ORDER BY taxa_alfabetizacao DESC) AS INTEGER) AS posicao
FROM fu WHERE taxa_alfabetizacao IS NOT NULL""",
)

TOP_MUNICIPALITIES = _with(
    FACTS,
    """SELECT ano, ID_Rede, posicao, id_municipio, alunos_avaliados, taxa_alfabetizacao FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY ano, ID_Rede
      ORDER BY taxa_alfabetizacao DESC NULLS LAST, alunos_avaliados DESC, id_municipio ASC) AS INTEGER) AS posicao
  FROM fm WHERE alunos_avaliados >= 30) WHERE posicao <= 10""",
)

LITERACY_FLAG_AUDIT = _with(
    SILVER_STUDENTS,
    f"""SELECT ano, count(*) AS com_nota,
  count(*) FILTER (WHERE alfabetizado IS DISTINCT FROM
    CASE WHEN proficiencia >= {model.LITERACY_CUTOFF} THEN '{model.LITERATE}' ELSE '{model.NOT_LITERATE}' END) AS divergentes
FROM sa WHERE proficiencia IS NOT NULL GROUP BY ano""",
)

UNKNOWN_CODES = _with(
    UNION_ROWS,
    f"""SELECT coluna, valor, count(*) AS linhas FROM (
  SELECT 'rede' AS coluna, {_t('rede')} AS valor FROM uni
  UNION ALL SELECT 'presenca', {_t('presenca')} FROM uni
  UNION ALL SELECT 'preenchimento_caderno', {_t('preenchimento_caderno')} FROM uni
  UNION ALL SELECT 'alfabetizado', {_t('alfabetizado')} FROM uni)
WHERE valor IS NULL
   OR (coluna = 'rede' AND valor NOT IN ('0','1','2','3','4','5','6'))
   OR (coluna <> 'rede' AND valor NOT IN ('0','1'))
GROUP BY coluna, valor""",
)

UNMATCHED_MUNICIPALITIES = _with(
    UNION_ROWS,
    f"""SELECT {_t('id_municipio')} AS id_municipio, count(*) AS linhas FROM uni
WHERE id_municipio IS NOT NULL AND {_t('id_municipio')} NOT IN (SELECT {_t('municipio_id')} FROM municipio)
GROUP BY 1""",
)

CONFLICTING_STUDENTS = _with(
    SILVER_STUDENTS,
    "SELECT id_aluno, count(*) AS linhas, count(DISTINCT ano) AS anos FROM sa WHERE id_aluno IS NOT NULL GROUP BY id_aluno HAVING count(*) >= 2",
)

ROLLUP_CONSISTENCY = _with(
    FACTS,
    f"""SELECT coalesce(m.ano, u.ano, b.ano) AS ano, coalesce(m.ID_Rede, u.ID_Rede, b.ID_Rede) AS ID_Rede,
  m.alunos_avaliados AS avaliados_municipio, u.alunos_avaliados AS avaliados_uf, b.alunos_avaliados AS avaliados_brasil,
  coalesce({' AND '.join(f'm.{c} = u.{c} AND u.{c} = b.{c}' for c in model.COUNT_COLUMNS)}, false) AS confere
FROM (SELECT ano, ID_Rede, {SUM_COUNTS} FROM fm GROUP BY 1, 2) m
FULL JOIN (SELECT ano, ID_Rede, {SUM_COUNTS} FROM fu GROUP BY 1, 2) u ON m.ano = u.ano AND m.ID_Rede = u.ID_Rede
FULL JOIN (SELECT ano, ID_Rede, {SUM_COUNTS} FROM fb GROUP BY 1, 2) b
  ON coalesce(m.ano, u.ano) = b.ano AND coalesce(m.ID_Rede, u.ID_Rede) = b.ID_Rede""",
)

RATES_ABOVE_100 = _with(
    FACTS,
    """SELECT ano, id_municipio, ID_Rede, taxa_alfabetizacao, taxa_presenca, taxa_preenchimento FROM fm
WHERE taxa_alfabetizacao > 100 OR taxa_presenca > 100 OR taxa_preenchimento > 100""",
)

TARGET_COVERAGE = _with(
    FACTS,
    """SELECT 'municipio' AS nivel, ano, count(*) AS fatos, count(meta) AS com_meta FROM fm GROUP BY ano
UNION ALL SELECT 'uf', ano, count(*), count(meta) FROM fu GROUP BY ano
UNION ALL SELECT 'brasil', ano, count(*), count(meta) FROM fb GROUP BY ano""",
)

ROW_RECONCILIATION = _with(
    SILVER_STUDENTS,
    """SELECT b.n AS linhas_batch, s.n AS linhas_stream, v.n AS linhas_silver, b.n + s.n - v.n AS diferenca, b.n + s.n - v.n = 0 AS confere
FROM (SELECT count(*) AS n FROM alunos) b, (SELECT count(*) AS n FROM ev_rows) s, (SELECT count(*) AS n FROM sa) v""",
)

REPEATED_MAPPING_KEYS = _with(
    f"""{SILVER_META_MUNICIPIO},
{SILVER_META_UF},
{SILVER_META_BRASIL}""",
    f"""SELECT 'municipio' AS mapa, k AS chave, count(*) AS linhas FROM (SELECT {_t('municipio_id')} AS k FROM municipio) GROUP BY k HAVING count(*) > 1
UNION ALL SELECT 'uf', sigla, count(*) FROM uf WHERE sigla IS NOT NULL GROUP BY sigla HAVING count(*) > 1
UNION ALL SELECT 'meta_municipio', concat_ws('|', ano, id_municipio, ID_Rede), count(*) FROM smm
  WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND ID_Rede IS NOT NULL GROUP BY ano, id_municipio, ID_Rede HAVING count(*) > 1
UNION ALL SELECT 'meta_uf', concat_ws('|', ano, UF, ID_Rede), count(*) FROM smu
  WHERE ano IS NOT NULL AND UF IS NOT NULL AND ID_Rede IS NOT NULL GROUP BY ano, UF, ID_Rede HAVING count(*) > 1
UNION ALL SELECT 'meta_brasil', concat_ws('|', ano, ID_Rede), count(*) FROM smb
  WHERE ano IS NOT NULL AND ID_Rede IS NOT NULL GROUP BY ano, ID_Rede HAVING count(*) > 1""",
)

STREAMED_EVENT_COUNTS = _with(
    EVENT_ROWS,
    f"""SELECT ano, id_municipio, {_label_case(_t('rede'), LABEL_TO_CODE, 'rede')} AS rede, count(*) AS eventos,
  count(*) FILTER (WHERE presenca = '1') AS presentes, count(*) FILTER (WHERE alfabetizado = '1') AS alfabetizados
FROM ev_rows GROUP BY 1, 2, 3""",
)

ARRIVALS_PER_DAY = _with(
    EVENT_STATUS,
    """SELECT CAST(timezone('UTC', chegada) AS DATE) AS dia, count(*) AS arquivos,
  count(*) FILTER (WHERE status = 'ok') AS validos, count(*) FILTER (WHERE status <> 'ok') AS invalidos
FROM ev_status GROUP BY 1""",
)

LATE_EVENTS = _with(
    EVENT_ROWS,
    """SELECT ano, count(*) AS eventos, min(chegada) AS primeira_chegada, max(chegada) AS ultima_chegada
FROM ev_rows WHERE ano IS NOT NULL AND ano < year(timezone('UTC', chegada)) GROUP BY ano""",
)

RESENT_EVENT_FILES = """
SELECT arg_min(arquivo, (chegada, arquivo)) AS primeiro_arquivo, count(*) AS arquivos,
  min(chegada) AS primeira_chegada, max(chegada) AS ultima_chegada
FROM eventos_alunos GROUP BY conteudo HAVING count(*) >= 2"""


QUARANTINED_FILES = _with(EVENT_STATUS, "SELECT arquivo, chegada, status FROM ev_status WHERE status <> 'ok'")

MUNICIPAL_TARGET_SERIES = _with(
    SILVER_META_MUNICIPIO,
    "SELECT * FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT ano, id_municipio, ID_Rede, CAST({y} AS BIGINT) AS ano_meta, {c} AS meta FROM smm"
        for y, c in zip(model.TARGET_YEARS, model.TARGET_COLUMNS)
    )
    + ") WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND ID_Rede IS NOT NULL AND meta IS NOT NULL",
)

# --- single operators over whole tables -----------------------------------

_NO_REDE = [c for c in model.STUDENT_COLUMNS if c != "rede"]
_METAS_T = ", ".join(model.TARGET_COLUMNS)

STORED_STUDENT_ROWS = "SELECT * FROM alunos"

TARGET_JOIN_PROJECTION = _with(
    SILVER_META_MUNICIPIO, f"SELECT ano AS ano_base, id_municipio, ID_Rede, {_METAS_T} FROM smm"
)

STATE_TARGETS_WITHOUT_YEARS = "SELECT ano, rede FROM meta_alfabetizacao_uf"

TARGET_OF_BASE_YEAR = _with(
    SILVER_META_MUNICIPIO,
    "SELECT ano, id_municipio, ID_Rede, CASE ano "
    + " ".join(f"WHEN {y} THEN {c}" for y, c in zip(model.TARGET_YEARS, model.TARGET_COLUMNS))
    + " END AS meta FROM smm",
)

STUDENTS_WITH_KNOWN_KEYS = _with(
    SILVER_STUDENTS,
    "SELECT * FROM sa WHERE ano IS NOT NULL AND id_municipio IS NOT NULL AND UF IS NOT NULL "
    "AND ID_Rede IS NOT NULL AND Rede IS NOT NULL",
)

STUDENTS_WITH_REGISTER = (
    f"SELECT {', '.join('a.' + c for c in model.STUDENT_COLUMNS)}, m.Municipio, m.UF "
    "FROM alunos a LEFT JOIN municipio m ON a.id_municipio = m.municipio_id"
)

REGISTER_KEY_CARDINALITY = f"""
SELECT 'municipio' AS mapa, CAST(sum(n) AS BIGINT) AS linhas, count(*) AS chaves, CAST(max(n) AS BIGINT) AS maior_repeticao, max(n) <= 1 AS valida
FROM (SELECT {_t('municipio_id')} AS k, count(*) AS n FROM municipio GROUP BY 1)
UNION ALL
SELECT 'uf', CAST(sum(n) AS BIGINT), count(*), CAST(max(n) AS BIGINT), max(n) <= 1
FROM (SELECT sigla AS k, count(*) AS n FROM uf GROUP BY 1)"""

_CLEAN_ONLY = f"""
{UNION_ROWS},
cln AS (SELECT DISTINCT {_CLEAN_STUDENT} FROM uni)"""

NETWORK_DECODED = _with(
    _CLEAN_ONLY,
    f"SELECT {', '.join(_NO_REDE)}, {_code_to_id('rede')} AS ID_Rede, {_label_case('rede', NETWORK_CODE_TEXT)} AS Rede FROM cln",
)

NETWORK_ENCODED = _with(
    SILVER_META_MUNICIPIO.replace(MUNICIPIO_KEYED + ",", "", 1).split("smm AS")[0].rstrip().rstrip(","),
    f"SELECT ano, id_municipio, Rede, {_METAS_T}, {_label_to_id('Rede')} AS ID_Rede FROM smm0",
)


def _one_flag(column: str) -> str:
    cols = ", ".join(
        f"{_label_case(c, model.FLAG_LABELS[column])} AS {c}" if c == column else c for c in model.STUDENT_COLUMNS
    )
    return _with(_CLEAN_ONLY, f"SELECT {cols} FROM cln")


ATTENDANCE_DECODED = _one_flag("presenca")
LITERACY_DECODED = _one_flag("alfabetizado")
COMPLETION_DECODED = _one_flag("preenchimento_caderno")

STATE_TARGETS_ENRICHED = _with(
    SILVER_META_UF.split("smu AS")[0].rstrip().rstrip(","),
    f"""SELECT t.ano, t.Rede AS rede, {', '.join('t.' + c for c in model.TARGET_COLUMNS)},
  CAST(u.id_uf AS BIGINT) AS id_uf, u.sigla AS UF, u.nome AS Nome_UF, u.regiao
FROM smu0 t LEFT JOIN uf u ON t.sigla_uf = u.sigla""",
)

STUDENTS_ENRICHED = _with(
    f"{_CLEAN_ONLY},\n{MUNICIPIO_KEYED}",
    f"SELECT {', '.join('c.' + c for c in model.STUDENT_COLUMNS)}, m.Municipio, m.UF FROM cln c LEFT JOIN mun m ON c.id_municipio = m.mun_key",
)


def _targets_joined(counts: str, targets: str, keys: tuple[str, ...]) -> str:
    on = " AND ".join(f"f.{k} = t.{k}" for k in keys)
    not_null = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    cols = ", ".join(f"f.{c}" for c in (*keys, *model.COUNT_COLUMNS))
    metas = ", ".join(f"t.{c}" for c in model.TARGET_COLUMNS)
    return _with(FACTS, f"SELECT {cols}, {metas} FROM {counts} f LEFT JOIN (SELECT * FROM {targets} WHERE {not_null}) t ON {on}")


MUNICIPAL_COUNTS_WITH_TARGETS = _targets_joined("cm", "smm", model.MUNICIPAL_GRAIN)
STATE_COUNTS_WITH_TARGETS = _targets_joined("cu", "smu", model.STATE_GRAIN)
NATIONAL_COUNTS_WITH_TARGETS = _targets_joined("cb", "smb", model.NATIONAL_GRAIN)

MUNICIPAL_COUNTS_ONLY = _with(FACTS, "SELECT * FROM cm")
STATE_COUNTS_ONLY = _with(FACTS, "SELECT * FROM cu")
NATIONAL_COUNTS_ONLY = _with(FACTS, "SELECT * FROM cb")
MUNICIPAL_COUNTS_WITH_RATES = _with(FACTS, f"SELECT *, {RATES} FROM cm")
TARGETS_BY_NAME = _with(SILVER_META_MUNICIPIO, "SELECT * FROM smm")

NETWORK_VALUES_AS_NUMBERS = _with(
    UNION_ROWS,
    f"""SELECT valor,
  CASE WHEN TRY_CAST(valor AS DECIMAL(38, 10)) = floor(TRY_CAST(valor AS DECIMAL(38, 10)))
       THEN TRY_CAST(TRY_CAST(valor AS DECIMAL(38, 10)) AS BIGINT) END AS numero,
  count(*) AS linhas
FROM (SELECT {_t('rede')} AS valor FROM uni) GROUP BY valor""",
)

EVENT_LOG_ROWS = _with(
    EVENT_ROWS,
    f"SELECT s.arquivo, s.chegada, {', '.join('r.' + c for c in model.STUDENT_COLUMNS)}, s.status "
    "FROM ev_status s LEFT JOIN ev_rows r ON s.arquivo = r.arquivo",
)

# Column lists of the Bronze tables as profiled: the six batch tables as
# delivered, then the valid streamed rows with their file name.
_TARGET_TAIL = ["rede", *model.TARGET_COLUMNS]
BRONZE_COLUMNS = {
    "alunos": [(f.name, f.dataType.simpleString()) for f in model.ALUNOS_SCHEMA.fields],
    "municipio": [("municipio_id", "string"), ("Municipio", "string"), ("UF", "string")],
    "uf": [("id_uf", "bigint"), ("sigla", "string"), ("nome", "string"), ("regiao", "string")],
    "meta_alfabetizacao_municipio": [("ano", "bigint"), ("id_municipio", "string"), ("rede", "string")]
    + [(c, "double") for c in model.TARGET_COLUMNS],
    "meta_alfabetizacao_uf": [("ano", "bigint"), ("sigla_uf", "string"), ("rede", "string")]
    + [(c, "double") for c in model.TARGET_COLUMNS],
    "meta_alfabetizacao_brasil": [("ano", "bigint"), ("rede", "string")] + [(c, "double") for c in model.TARGET_COLUMNS],
    "alunos_streaming": [(f.name, f.dataType.simpleString()) for f in model.ALUNOS_SCHEMA.fields] + [("arquivo", "string")],
}
_SOURCE = {t: t for t in BRONZE_COLUMNS} | {"alunos_streaming": "ev_rows"}


def _value_sql(col: str, kind: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)" if kind == "double" else col


def _column_stats(table: str) -> str:
    parts = []
    for col, kind in BRONZE_COLUMNS[table]:
        v = _value_sql(col, kind)
        parts.append(
            f"SELECT '{table}' AS tabela, '{col}' AS coluna, '{kind}' AS tipo, "
            f"count(*) FILTER (WHERE {v} IS NULL) AS nulos, "
            f"count(DISTINCT {v}) + max(CASE WHEN {v} IS NULL THEN 1 ELSE 0 END) AS distintos, "
            f"count(*) AS linhas FROM {_SOURCE[table]}"
        )
    return "\nUNION ALL ".join(parts)


def _table_stats(table: str) -> str:
    cols = ", ".join(_value_sql(c, k) for c, k in BRONZE_COLUMNS[table])
    return (
        f"SELECT '{table}' AS tabela, CAST({len(BRONZE_COLUMNS[table])} AS INTEGER) AS colunas, "
        f"(SELECT count(*) FROM {_SOURCE[table]}) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {_SOURCE[table]})) AS duplicadas, "
        f"(SELECT count(*) FROM {_SOURCE[table]}) AS linhas"
    )


COLUMN_STATS = "\nUNION ALL ".join(_column_stats(t) for t in BRONZE_COLUMNS)
TABLE_STATS = "\nUNION ALL ".join(_table_stats(t) for t in BRONZE_COLUMNS)
_PCT = "CASE WHEN linhas > 0 THEN round_even(CAST(nulos AS DOUBLE) * 100 / linhas * 100, 0) / 100 END"

BRONZE_PROFILE = _with(
    EVENT_ROWS,
    f"""SELECT c.tabela, t.linhas, t.colunas, c.coluna, c.tipo, c.nulos, {_PCT.replace('linhas', 't.linhas').replace('nulos', 'c.nulos')} AS pct_nulos,
  c.distintos, t.duplicadas
FROM ({COLUMN_STATS}) c JOIN ({TABLE_STATS}) t ON c.tabela = t.tabela""",
)
BRONZE_SHAPES = _with(EVENT_ROWS, f"SELECT tabela, linhas, colunas FROM ({TABLE_STATS})")
BRONZE_NULLS = _with(EVENT_ROWS, f"SELECT tabela, coluna, nulos, {_PCT} AS pct_nulos FROM ({COLUMN_STATS})")
BRONZE_DISTINCTS = _with(EVENT_ROWS, f"SELECT tabela, coluna, distintos FROM ({COLUMN_STATS})")
BRONZE_DUPLICATES = _with(EVENT_ROWS, f"SELECT tabela, duplicadas FROM ({TABLE_STATS})")

# --- layer job reports and layer comparisons --------------------------------

UNION_BATCH_ONLY = f"""
{EVENT_ROWS},
uni AS (SELECT {COLS} FROM alunos)"""
SILVER_STUDENTS_BATCH_ONLY = SILVER_STUDENTS.replace(UNION_ROWS, UNION_BATCH_ONLY, 1)
FACTS_BATCH_ONLY = FACTS.replace(SILVER_STUDENTS, SILVER_STUDENTS_BATCH_ONLY, 1)

SILVER_REGISTERS = f"""
smun AS (SELECT DISTINCT {_t('municipio_id')} AS municipio_id, {_t('Municipio')} AS municipio, {_t('UF')} AS uf FROM municipio),
suf AS (SELECT DISTINCT id_uf, {_t('sigla')} AS sigla, {_t('nome')} AS nome, {_t('regiao')} AS regiao FROM uf)"""

_SILVER_CTES = {
    "alunos": "sa",
    "municipio": "smun",
    "uf": "suf",
    "meta_alfabetizacao_municipio": "smm",
    "meta_alfabetizacao_uf": "smu",
    "meta_alfabetizacao_brasil": "smb",
}
_GOLD_CTES = {
    "dim_municipio": "(SELECT DISTINCT id_municipio, Municipio, UF FROM sa)",
    "dim_rede": "(SELECT DISTINCT ID_Rede, Rede FROM sa)",
    "dim_tempo": "(SELECT DISTINCT ano FROM sa)",
    "dim_uf": "(SELECT DISTINCT UF FROM sa)",
    "fato_alfabetizacao_municipio": "fm",
    "fato_alfabetizacao_uf": "fu",
    "fato_alfabetizacao_brasil": "fb",
}
_BRONZE_WIDTH = {t: len(BRONZE_COLUMNS[t]) for t in model.BATCH_TABLES}

BRONZE_LOAD_REPORT = "\nUNION ALL ".join(
    f"SELECT '{t}' AS tabela, count(*) AS linhas, CAST({_BRONZE_WIDTH[t]} AS INTEGER) AS colunas, 'ok' AS status FROM {t}"
    for t in model.BATCH_TABLES
)


def _counts_of(ctes: dict[str, str], prefix: str = "", status: bool = True) -> str:
    tail = ", 'ok' AS status" if status else ""
    return "\nUNION ALL ".join(
        f"SELECT {prefix}'{name}' AS tabela, count(*) AS linhas{tail} FROM {src}" for name, src in ctes.items()
    )


SILVER_LOAD_REPORT = _with(f"{FACTS},\n{SILVER_REGISTERS}", _counts_of(_SILVER_CTES))
GOLD_LOAD_REPORT = _with(FACTS, _counts_of(_GOLD_CTES, status=False))
BATCH_RUN_REPORT = _with(
    f"{FACTS_BATCH_ONLY},\n{SILVER_REGISTERS}",
    "\nUNION ALL ".join(
        [
            f"SELECT 'bronze' AS camada, '{t}' AS tabela, count(*) AS linhas, 'ok' AS status FROM {t}"
            for t in model.BATCH_TABLES
        ]
        + [f"SELECT 'silver', '{n}', count(*), 'ok' FROM {src}" for n, src in _SILVER_CTES.items()]
        + [f"SELECT 'gold', '{n}', count(*), 'ok' FROM {src}" for n, src in _GOLD_CTES.items()]
    ),
)

SILVER_COLUMNS = {
    "alunos": [(c, k) for c, k in BRONZE_COLUMNS["alunos"] if c != "rede"]
    + [("ID_Rede", "bigint"), ("Rede", "string"), ("Municipio", "string"), ("UF", "string")],
    "municipio": [("municipio_id", "string"), ("municipio", "string"), ("uf", "string")],
    "uf": BRONZE_COLUMNS["uf"],
    "meta_alfabetizacao_municipio": [("ano", "bigint"), ("id_municipio", "string"), ("Rede", "string")]
    + [(c, "double") for c in model.TARGET_COLUMNS]
    + [("ID_Rede", "bigint"), ("Municipio", "string"), ("UF", "string")],
    "meta_alfabetizacao_uf": [("ano", "bigint"), ("Rede", "string")]
    + [(c, "double") for c in model.TARGET_COLUMNS]
    + [("ID_Rede", "bigint"), ("id_uf", "bigint"), ("UF", "string"), ("Nome_UF", "string"), ("regiao", "string")],
    "meta_alfabetizacao_brasil": [("ano", "bigint"), ("Rede", "string")]
    + [(c, "double") for c in model.TARGET_COLUMNS]
    + [("ID_Rede", "bigint")],
}

SILVER_LAYER_VALIDATION = _with(
    f"{FACTS},\n{SILVER_REGISTERS}",
    "\nUNION ALL ".join(
        f"SELECT '{t}' AS tabela, count(*) AS linhas, '{c}' AS coluna, '{k}' AS tipo, count(*) FILTER (WHERE {c} IS NULL) AS nulos, "
        f"CASE WHEN count(*) > 0 THEN round_even(CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) * 100 / count(*) * 100, 0) / 100 END AS pct_nulos "
        f"FROM {_SILVER_CTES[t]}"
        for t, cols in SILVER_COLUMNS.items()
        for c, k in cols
    ),
)

_UNION_COLUMNS = BRONZE_COLUMNS["alunos"]
NON_NULL_BEFORE_AFTER = _with(
    SILVER_STUDENTS,
    f"""SELECT coalesce(b.coluna, a.coluna) AS coluna, b.n AS nao_nulos_antes, a.n AS nao_nulos_depois FROM
({' UNION ALL '.join(f"SELECT '{c}' AS coluna, count({_value_sql(c, k)}) AS n FROM uni" for c, k in _UNION_COLUMNS)}) b
FULL JOIN
({' UNION ALL '.join(f"SELECT '{c}' AS coluna, count({c}) AS n FROM sa" for c, k in SILVER_COLUMNS['alunos'])}) a
ON b.coluna = a.coluna""",
)

_BEFORE_COLUMNS = {"alunos": _UNION_COLUMNS, **{t: BRONZE_COLUMNS[t] for t in model.SILVER_TABLES if t != "alunos"}}
_BEFORE_SOURCES = {"alunos": "uni", **{t: t for t in model.SILVER_TABLES if t != "alunos"}}


def _shape_rows() -> str:
    rows = []
    for t in model.SILVER_TABLES:
        before = dict(_BEFORE_COLUMNS[t])
        after = dict(SILVER_COLUMNS[t])
        names = list(before) + [c for c in after if c not in before]
        for c in names:
            tb = f"'{before[c]}'" if c in before else "NULL"
            ta = f"'{after[c]}'" if c in after else "NULL"
            rows.append(
                f"SELECT '{t}' AS tabela, '{c}' AS coluna, {tb} AS tipo_antes, {ta} AS tipo_depois, "
                f"(SELECT count(*) FROM {_BEFORE_SOURCES[t]}) AS linhas_antes, (SELECT count(*) FROM {_SILVER_CTES[t]}) AS linhas_depois"
            )
    return "\nUNION ALL ".join(rows)


SHAPES_BEFORE_AFTER = _with(f"{FACTS},\n{SILVER_REGISTERS}", _shape_rows())

SOURCE_COLUMN_NAMES = """
SELECT table_name AS tabela, column_name AS coluna, replace(lower(trim(column_name)), ' ', '_') AS padrao
FROM information_schema.columns
WHERE table_name IN ('alunos', 'municipio', 'uf', 'meta_alfabetizacao_municipio', 'meta_alfabetizacao_uf',
                     'meta_alfabetizacao_brasil', 'eventos_alunos')"""

LOOKUPS_AS_CSV = "SELECT 'uf' AS tabela, CAST(id_uf AS BIGINT) AS codigo, sigla AS rotulo FROM uf\nUNION ALL " + "\nUNION ALL ".join(
    f"SELECT 'rede', {k}, '{v}'" for k, v in model.NETWORK_LABELS.items()
)


BOOKLET_LITERACY = _with(
    SILVER_STUDENTS,
    f"""SELECT ano, caderno, ID_Rede, {COUNTS},
    {RATES}, proficiencia_media
FROM (SELECT ano, upper(caderno) AS caderno, ID_Rede, avg(proficiencia) AS proficiencia_media, {COUNT_EXPRS}
      FROM sa WHERE ano IS NOT NULL AND caderno IS NOT NULL AND ID_Rede IS NOT NULL
      GROUP BY ano, upper(caderno), ID_Rede)""",
)

STATE_CODE_MISMATCHES = _with(
    f"{SILVER_STUDENTS},\n{SILVER_REGISTERS}",
    """SELECT m.municipio_id, m.uf AS UF, u.sigla AS UF_esperada,
  (SELECT count(*) FROM sa WHERE sa.id_municipio = m.municipio_id) AS alunos
FROM smun m LEFT JOIN (SELECT CAST(id_uf AS VARCHAR) AS prefixo, min(sigla) AS sigla FROM suf GROUP BY 1) u
  ON u.prefixo = substr(m.municipio_id, 1, 2)
WHERE m.uf IS NULL OR u.sigla IS NULL OR m.uf <> u.sigla""",
)

REVISED_MUNICIPAL_FACTS = f"""
SELECT a.ano, a.id_municipio, a.ID_Rede, CASE WHEN b.ano IS NULL THEN 'novo' ELSE 'alterado' END AS situacao,
  b.alunos_avaliados AS avaliados_antes, a.alunos_avaliados AS avaliados_depois,
  b.taxa_alfabetizacao AS taxa_antes, a.taxa_alfabetizacao AS taxa_depois,
  a.taxa_alfabetizacao - b.taxa_alfabetizacao AS variacao
FROM ({MUNICIPAL_FACT}) a LEFT JOIN ({_with(FACTS_BATCH_ONLY, 'SELECT * FROM fm')}) b
  ON a.ano = b.ano AND a.id_municipio = b.id_municipio AND a.ID_Rede = b.ID_Rede
WHERE b.ano IS NULL OR {' OR '.join(f'a.{c} <> b.{c}' for c in model.COUNT_COLUMNS)}"""

TARGET_TRAJECTORIES = f"""
SELECT f.id_municipio, f.ID_Rede, t.ano_meta, f.ano AS ano_base, f.taxa_alfabetizacao, f.variacao_anual,
  f.taxa_alfabetizacao + f.variacao_anual * (t.ano_meta - f.ano) AS taxa_projetada, t.meta,
  f.taxa_alfabetizacao + f.variacao_anual * (t.ano_meta - f.ano) - t.meta AS diferenca
FROM (SELECT *, (taxa_alfabetizacao - taxa_anterior) / (ano - ano_anterior) AS variacao_anual FROM (
    SELECT ano, id_municipio, ID_Rede, taxa_alfabetizacao, lead(ano) OVER w AS ano_anterior,
      lead(taxa_alfabetizacao) OVER w AS taxa_anterior, row_number() OVER w AS ordem
    FROM ({MUNICIPAL_FACT}) WHERE taxa_alfabetizacao IS NOT NULL
    WINDOW w AS (PARTITION BY id_municipio, ID_Rede ORDER BY ano DESC)) WHERE ordem = 1 AND ano_anterior IS NOT NULL) f
JOIN ({MUNICIPAL_TARGET_SERIES}) t
  ON t.ano = f.ano AND t.id_municipio = f.id_municipio AND t.ID_Rede = f.ID_Rede AND t.ano_meta > f.ano"""

WEIGHTED_STATE_LITERACY = _with(
    f"""{SILVER_STUDENTS},
rated AS (SELECT ano, UF, ID_Rede, id_escola, peso_aluno AS w, CASE WHEN alfabetizado = '{model.LITERATE}' THEN 1.0::DOUBLE ELSE 0 END AS y
  FROM sa WHERE ano IS NOT NULL AND UF IS NOT NULL AND ID_Rede IS NOT NULL AND id_escola IS NOT NULL
    AND alfabetizado IS NOT NULL AND peso_aluno > 0),
grp AS (SELECT ano, UF, ID_Rede, count(*) AS alunos, count(DISTINCT id_escola) AS escolas, sum(w) AS total, sum(w * y) / sum(w) AS p
  FROM rated GROUP BY ano, UF, ID_Rede),
off AS (SELECT r.ano, r.UF, r.ID_Rede, r.id_escola, sum(r.w * (r.y - g.p)) AS r
  FROM rated r JOIN grp g USING (ano, UF, ID_Rede) GROUP BY ALL)""",
    """SELECT ano, UF, ID_Rede, any_value(g.alunos) AS alunos, any_value(g.escolas) AS escolas, 100 * any_value(g.p) AS taxa_ponderada,
  CASE WHEN any_value(g.escolas) > 1 THEN
    100 * sqrt(any_value(g.escolas) / (any_value(g.escolas) - 1) * sum(off.r * off.r)) / any_value(g.total) END AS erro_padrao
FROM grp g JOIN off USING (ano, UF, ID_Rede) GROUP BY ano, UF, ID_Rede""",
)


REPAIRED_FILES = _with(
    EVENT_STATUS,
    f"""SELECT q.arquivo, q.chegada, arg_min(r.arquivo, (r.chegada, r.arquivo)) AS arquivo_reenvio, min(r.chegada) AS chegada_reenvio,
  (epoch_us(min(r.chegada)) - epoch_us(q.chegada)) / 1000000.0 AS atraso_segundos
FROM ev_status q JOIN eventos_reenviados r ON r.arquivo_original = q.arquivo AND r.arquivo <> q.arquivo AND r.chegada > q.chegada
WHERE q.status <> 'ok' AND length({_t('r.conteudo')}) > 0 AND json_valid(r.conteudo) AND json_type(CASE WHEN json_valid(r.conteudo) THEN r.conteudo END) = 'OBJECT'
GROUP BY q.arquivo, q.chegada""",
)


def expected_results_sql() -> dict[str, str]:
    """Expected-result SQL by job name."""
    return {
        "quarantine_resubmission": REPAIRED_FILES,
        "literacy_by_booklet": BOOKLET_LITERACY,
        "municipality_state_audit": STATE_CODE_MISMATCHES,
        "streamed_fact_revision": REVISED_MUNICIPAL_FACTS,
        "target_trajectory_gap": TARGET_TRAJECTORIES,
        "weighted_literacy_state": WEIGHTED_STATE_LITERACY,
        "source_table_scan": SOURCE_TABLE_SCAN,
        "dedup_rows": DISTINCT_STUDENT_ROWS,
        "strip_string_columns": STRIPPED_STUDENT_ROWS,
        "threshold_flag": RECOMPUTED_LITERACY_FLAG,
        "json_document_scan": EVENT_DOCUMENTS,
        "event_file_validation": EVENT_FILE_STATUS,
        "stream_json_ingest": INGESTED_EVENT_ROWS,
        "stream_ingest_restart": INGESTED_EVENT_ROWS,
        "union_batch_stream": BATCH_PLUS_STREAM_ROWS,
        "key_overlap": STREAMED_ID_OVERLAP,
        "silver_alunos": SILVER_STUDENT_ROWS,
        "stream_silver_handoff": SILVER_STUDENT_ROWS,
        "silver_meta_municipio": SILVER_MUNICIPAL_TARGETS,
        "silver_meta_uf": SILVER_STATE_TARGETS,
        "silver_meta_brasil": SILVER_NATIONAL_TARGETS,
        "silver_municipio": SILVER_MUNICIPALITIES,
        "silver_uf": SILVER_STATES,
        "fact_municipality": MUNICIPAL_FACT,
        "streaming_run": MUNICIPAL_FACT,
        "incremental_fact_refresh": MUNICIPAL_FACT,
        "fact_state": STATE_FACT,
        "fact_national": NATIONAL_FACT,
        "dim_municipality": MUNICIPALITY_DIMENSION,
        "dim_network": NETWORK_DIMENSION,
        "dim_year": YEAR_DIMENSION,
        "dim_state": STATE_DIMENSION,
        "target_gap_municipality": MUNICIPAL_TARGET_GAP,
        "target_gap_state": STATE_TARGET_GAP,
        "target_gap_national": NATIONAL_TARGET_GAP,
        "municipalities_below_target": MUNICIPALITIES_BELOW_TARGET,
        "literacy_by_school": SCHOOL_LITERACY,
        "literacy_by_grade": GRADE_LITERACY,
        "literacy_by_region": REGION_LITERACY,
        "literacy_trend_municipality": MUNICIPAL_LITERACY_TREND,
        "state_literacy_ranking": STATE_RANKING,
        "top_municipalities_by_literacy": TOP_MUNICIPALITIES,
        "literacy_flag_audit": LITERACY_FLAG_AUDIT,
        "unknown_codes_report": UNKNOWN_CODES,
        "unmatched_municipalities": UNMATCHED_MUNICIPALITIES,
        "conflicting_student_records": CONFLICTING_STUDENTS,
        "rollup_consistency_check": ROLLUP_CONSISTENCY,
        "rate_above_100_check": RATES_ABOVE_100,
        "target_coverage": TARGET_COVERAGE,
        "reconcile_row_counts": ROW_RECONCILIATION,
        "mapping_key_check": REPEATED_MAPPING_KEYS,
        "stream_literacy_counts": STREAMED_EVENT_COUNTS,
        "stream_arrivals_by_day": ARRIVALS_PER_DAY,
        "stream_late_events": LATE_EVENTS,
        "stream_duplicate_files": RESENT_EVENT_FILES,
        "quarantined_event_files": QUARANTINED_FILES,
        "target_series_municipality": MUNICIPAL_TARGET_SERIES,
        "parquet_scan": STORED_STUDENT_ROWS,
        "select_rename_drop": TARGET_JOIN_PROJECTION,
        "drop_columns_by_prefix": STATE_TARGETS_WITHOUT_YEARS,
        "target_for_year": TARGET_OF_BASE_YEAR,
        "drop_null_group_keys": STUDENTS_WITH_KNOWN_KEYS,
        "lookup_enrich": STUDENTS_WITH_REGISTER,
        "lookup_cardinality_check": REGISTER_KEY_CARDINALITY,
        "decode_network": NETWORK_DECODED,
        "encode_network": NETWORK_ENCODED,
        "decode_attendance": ATTENDANCE_DECODED,
        "decode_literacy": LITERACY_DECODED,
        "decode_completion": COMPLETION_DECODED,
        "enrich_state": STATE_TARGETS_ENRICHED,
        "enrich_municipality": STUDENTS_ENRICHED,
        "join_municipality_targets": MUNICIPAL_COUNTS_WITH_TARGETS,
        "join_state_targets": STATE_COUNTS_WITH_TARGETS,
        "join_national_targets": NATIONAL_COUNTS_WITH_TARGETS,
        "conditional_counts": MUNICIPAL_COUNTS_ONLY,
        "rollup_state": STATE_COUNTS_ONLY,
        "rollup_national": NATIONAL_COUNTS_ONLY,
        "percentage_rates": MUNICIPAL_COUNTS_WITH_RATES,
        "sort_nulls_last": TARGETS_BY_NAME,
        "coerce_nullable_int": NETWORK_VALUES_AS_NUMBERS,
        "stream_parquet_append": EVENT_LOG_ROWS,
        "stream_consume_once": INGESTED_EVENT_ROWS,
        "profile_layer": BRONZE_PROFILE,
        "profile_shape": BRONZE_SHAPES,
        "profile_nulls": BRONZE_NULLS,
        "profile_distinct": BRONZE_DISTINCTS,
        "profile_duplicates": BRONZE_DUPLICATES,
        "silver_transform": SILVER_STUDENT_ROWS,
        "bronze_batch_load": BRONZE_LOAD_REPORT,
        "silver_load": SILVER_LOAD_REPORT,
        "gold_load": GOLD_LOAD_REPORT,
        "batch_run": BATCH_RUN_REPORT,
        "validate_layer": SILVER_LAYER_VALIDATION,
        "compare_non_null_counts": NON_NULL_BEFORE_AFTER,
        "compare_shapes": SHAPES_BEFORE_AFTER,
        "standardize_column_names": SOURCE_COLUMN_NAMES,
        "csv_mapping_scan": LOOKUPS_AS_CSV,
        "parquet_overwrite_sink": SOURCE_TABLE_SCAN,
        "parquet_multi_file_scan": SOURCE_TABLE_SCAN,
    }
