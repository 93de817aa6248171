"""Declared schemas of the raw source views and of the prepared tables.

Sources are read with these schemas instead of inferring them, so a file
with extra columns still reads (unknown columns pass through when read
without a schema) and a file missing a column reads it as null, or as the
column's default, whatever the table's other files have.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


# Operation of movements whose file has no operation column.
DEFAULT_OPERATION = "PADRAO"

# Field metadata that gives a column's value in the files that lack it.  Nulls
# in the files that have the column stay null.
ABSENT = "EXISTS_DEFAULT"


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Stock-ledger credits per worker, as the movement view delivers them.
RAW_MOVES = _schema(
    ("Tipo", StringType()),
    ("Grupo", StringType()),
    ("DtNow", TimestampNTZType()),
    ("Curva", StringType()),
    ("IdUsuario", LongType()),
    ("Marca", StringType()),
    ("Qtd", StringType()),
    ("Produto", StringType()),
    ("Empresa", StringType()),
    ("Nome", StringType()),
    ("IdProduto", LongType()),
    ("Movimentacoes", IntegerType()),
    ("operacao", StringType()),
    ("fator_multiplicador", DoubleType()),
)

RAW_MOVES["operacao"].metadata[ABSENT] = f"'{DEFAULT_OPERATION}'"

# Stock-count tasks, one row per item counted in a session; the end time is text.
RAW_COUNTS = _schema(
    ("IdGrupoInventario", LongType()),
    ("Descricao", StringType()),
    ("DtInicio", TimestampNTZType()),
    ("DtFim", StringType()),
    ("IdUsuario", LongType()),
    ("Codigo", StringType()),
    ("CriacaoInventario", TimestampNTZType()),
    ("Usuario", StringType()),
    ("CodigoFabricante", StringType()),
)

# Picking lines timed by handheld scanners.
RAW_PICKS = _schema(
    ("IdSeparar", LongType()),
    ("IdUsuario", LongType()),
    ("DtInicioColetor", TimestampNTZType()),
    ("DtFimColetor", TimestampNTZType()),
    ("DtInicioSeparacao", TimestampNTZType()),
    ("Codigo", StringType()),
    ("Nome", StringType()),
    ("Produto", StringType()),
    ("CodigoFabricante", StringType()),
    ("filial", StringType()),
)

# The three weight sheets stacked: dimension is 'branch', 'operation' or 'group'.
RAW_WEIGHTS = _schema(
    ("dimension", StringType()),
    ("seq", LongType()),
    ("key", StringType()),
    ("factor", DoubleType()),
)

# Prepared, unscored movements: the snapshot's layout.
PREPARED_MOVES = _schema(
    ("tipo", StringType()),
    ("grupo", StringType()),
    ("data_hora_mov", TimestampNTZType()),
    ("curva", StringType()),
    ("id_conferente", LongType()),
    ("marca", StringType()),
    ("qtd", DoubleType()),
    ("produto", StringType()),
    ("local", StringType()),
    ("conferente", StringType()),
    ("id_produto", LongType()),
    ("movimentacoes", DoubleType()),
    ("operacao", StringType()),
    ("fator_multiplicador", DoubleType()),
    ("data", DateType()),
    ("ano", IntegerType()),
    ("mes", IntegerType()),
)

PREPARED_COUNTS = _schema(
    ("count_group_id", LongType()),
    ("count_group", StringType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("worker_id", LongType()),
    ("item_code", StringType()),
    ("created_at", TimestampNTZType()),
    ("worker", StringType()),
    ("maker_code", StringType()),
    ("minutes", DoubleType()),
    ("day", DateType()),
)

PREPARED_PICKS = _schema(
    ("pick_id", LongType()),
    ("worker_id", LongType()),
    ("scan_started_at", TimestampNTZType()),
    ("scan_ended_at", TimestampNTZType()),
    ("pick_started_at", TimestampNTZType()),
    ("item_code", StringType()),
    ("worker", StringType()),
    ("product", StringType()),
    ("maker_code", StringType()),
    ("branch", StringType()),
    ("scan_minutes", DoubleType()),
    ("full_minutes", DoubleType()),
    ("day", DateType()),
)

WEIGHTS = StructType(
    [
        StructField("dimension", StringType(), True),
        StructField("key", StringType(), True),
        StructField("factor", DoubleType(), True),
    ]
)

__all__ = [
    "PREPARED_COUNTS",
    "PREPARED_MOVES",
    "PREPARED_PICKS",
    "RAW_COUNTS",
    "RAW_MOVES",
    "RAW_PICKS",
    "RAW_WEIGHTS",
    "WEIGHTS",
]
