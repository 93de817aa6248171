"""DuckDB SQL fragments used by the reference SQL that documents and tests each job.

The fragments restate the preparation rules over the raw tables (registered
as views under their table names), so each job's reference SQL is a plain
SELECT that an independent engine can run.
"""

from __future__ import annotations

from stockpulse.functions.numbers import DECIMAL_TEXT
from stockpulse.functions.text import WHITESPACE_CLASS
from stockpulse.functions.times import ISO_LOCAL_TIMESTAMP


def strip(expr: str) -> str:
    ws = WHITESPACE_CLASS
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^{ws}+|{ws}+$', '', 'g')"


def label(expr: str) -> str:
    return f"upper(coalesce({strip(expr)}, 'NONE'))"


def name(expr: str) -> str:
    return f"coalesce({strip(expr)}, 'None')"


def key(expr: str) -> str:
    return f"upper(coalesce({strip(expr)}, 'NAN'))"


def number_text(expr: str, default: str) -> str:
    s = strip(expr)
    return f"coalesce(CASE WHEN regexp_full_match({s}, '{DECIMAL_TEXT}') THEN TRY_CAST({s} AS DOUBLE) END, {default})"


def number(expr: str, default: str) -> str:
    return f"CASE WHEN {expr} IS NULL OR isnan(CAST({expr} AS DOUBLE)) THEN {default} ELSE CAST({expr} AS DOUBLE) END"


def iso_timestamp(expr: str) -> str:
    s = strip(expr)
    return f"CASE WHEN regexp_full_match({s}, '{ISO_LOCAL_TIMESTAMP}') THEN TRY_CAST({s} AS TIMESTAMP) END"


def micros(a: str, b: str) -> str:
    return f"(epoch_us({b}) - epoch_us({a}))"


def rint(expr: str, places: int = 0) -> str:
    if places == 0:
        return f"round_even({expr}, 0)"
    scale = 10**places
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


MOVES = f"""moves AS (
  SELECT {label('Tipo')} AS tipo, {label('Grupo')} AS grupo, DtNow AS data_hora_mov, {label('Curva')} AS curva,
         IdUsuario AS id_conferente, {label('Marca')} AS marca, {number_text('Qtd', '0.0')} AS qtd,
         {label('Produto')} AS produto, {label('Empresa')} AS local, {label('Nome')} AS conferente,
         IdProduto AS id_produto, {number('Movimentacoes', '0.0')} AS movimentacoes,
         {label('operacao')} AS operacao, {number('fator_multiplicador', '1.0')} AS fator_multiplicador,
         CAST(DtNow AS DATE) AS data, CAST(year(DtNow) AS INTEGER) AS ano, CAST(month(DtNow) AS INTEGER) AS mes
  FROM stock_moves
)"""

WEIGHTS = f"""weights AS (
  SELECT dimension, k AS key, coalesce(factor, 1.0) AS factor FROM (
    SELECT dimension, {key('key')} AS k, CAST(factor AS DOUBLE) AS factor,
           row_number() OVER (PARTITION BY dimension, {key('key')} ORDER BY seq) AS rn
    FROM score_weights WHERE dimension IN ('branch', 'operation', 'group')
  ) WHERE rn = 1
)"""

SCORED = """scored AS (
  SELECT m.*, coalesce(b.factor, 1.0) AS branch_factor, coalesce(o.factor, 1.0) AS operation_factor,
         coalesce(g.factor, 1.0) AS group_factor,
         m.qtd * m.fator_multiplicador * coalesce(b.factor, 1.0) * coalesce(o.factor, 1.0)
           * coalesce(g.factor, 1.0) AS raw_points
  FROM moves m
  LEFT JOIN weights b ON b.dimension = 'branch' AND b.key = m.local
  LEFT JOIN weights o ON o.dimension = 'operation' AND o.key = m.operacao
  LEFT JOIN weights g ON g.dimension = 'group' AND g.key = m.grupo
)"""

COUNTS = f"""counts AS (
  SELECT IdGrupoInventario AS count_group_id, {name('Descricao')} AS count_group, DtInicio AS started_at,
         {iso_timestamp('DtFim')} AS ended_at, IdUsuario AS worker_id, {name('Codigo')} AS item_code,
         CriacaoInventario AS created_at, {name('Usuario')} AS worker, {name('CodigoFabricante')} AS maker_code,
         {micros('DtInicio', iso_timestamp('DtFim'))} AS us, CAST(DtInicio AS DATE) AS day
  FROM count_tasks
)"""

PICKS = f"""picks AS (
  SELECT IdSeparar AS pick_id, IdUsuario AS worker_id, DtInicioColetor AS scan_started_at,
         DtFimColetor AS scan_ended_at, DtInicioSeparacao AS pick_started_at, {name('Codigo')} AS item_code,
         {name('Nome')} AS worker, {name('Produto')} AS product, {name('CodigoFabricante')} AS maker_code,
         filial AS branch, {micros('DtInicioColetor', 'DtFimColetor')} AS scan_us,
         {micros('DtInicioSeparacao', 'DtFimColetor')} AS full_us, CAST(DtInicioColetor AS DATE) AS day
  FROM pick_tasks
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def board(where: str, by: tuple[str, ...] = (), extra: str = "") -> str:
    """A leaderboard over ``scored`` rows matching ``where``, grouped by ``by`` and worker."""
    part = f"PARTITION BY {', '.join(by)} " if by else ""
    keys = "".join(f"{b}, " for b in by)
    return f"""SELECT {keys}CAST(row_number() OVER ({part}ORDER BY sum(raw_points) / 10 DESC, conferente) AS INTEGER) AS position,
       conferente AS worker, CAST({rint('sum(raw_points) / 10')} AS BIGINT) AS points,
       count(*) AS movement_rows, sum(qtd) AS qty{extra}
FROM scored WHERE {where}
GROUP BY {keys}conferente"""


def thousands(expr: str, sep: str = ".") -> str:
    """A whole number with ``sep`` between groups of three digits; null -> '-'."""
    grouped = f"format('{{:,}}', CAST({expr} AS BIGINT))"
    if sep != ",":
        grouped = f"replace({grouped}, ',', '{sep}')"
    return f"coalesce({grouped}, '-')"


def hhmmss(expr: str) -> str:
    """Minutes as hh:mm:ss from seconds rounded half to even; hours floor and do not wrap."""
    s = f"CAST(round_even(({expr}) * 60, 0) AS BIGINT)"
    return (
        f"CASE WHEN {expr} IS NULL OR isnan({expr}) THEN '-' ELSE printf('%02d:%02d:%02d', "
        f"CAST(floor({s} / 3600.0) AS BIGINT), CAST(floor((({s} % 3600) + 3600) % 3600 / 60.0) AS BIGINT), "
        f"((({s} % 60) + 60) % 60)) END"
    )


def change(expr: str) -> str:
    """'+6.2% vs período anterior'; '' when the change is null."""
    return (
        f"CASE WHEN {expr} IS NULL THEN '' ELSE (CASE WHEN {expr} >= 0 THEN '+' ELSE '' END) "
        f"|| printf('%.1f', {expr}) || '% vs período anterior' END"
    )
