"""Preparation of raw source rows: renames, lenient coercion and text cleaning.

Each function is one ``select`` over its input, so Catalyst collapses it into
the scan's projection and the whole preparation runs inside whole-stage
codegen.  Known columns are renamed and coerced when present; unknown columns
pass through after the known ones.  Preparing already prepared rows changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.numbers import lenient_number
from stockpulse.functions.text import NULL_UPPER, clean_label, clean_name, strip_edges
from stockpulse.functions.times import duration_micros, lenient_timestamp, micros_to_minutes
from stockpulse.sources import schemas

# Raw movement-view column -> prepared name.
MOVE_RENAMES = {
    "Tipo": "tipo",
    "Grupo": "grupo",
    "DtNow": "data_hora_mov",
    "Curva": "curva",
    "IdUsuario": "id_conferente",
    "Marca": "marca",
    "Qtd": "qtd",
    "Produto": "produto",
    "Empresa": "local",
    "Nome": "conferente",
    "IdProduto": "id_produto",
    "Movimentacoes": "movimentacoes",
}

# Movement text columns: stripped, upper-cased, null as 'NONE'.
MOVE_TEXT = ("tipo", "grupo", "curva", "marca", "produto", "local", "conferente", "operacao")

# Raw stock-count column -> prepared name.
COUNT_RENAMES = {
    "IdGrupoInventario": "count_group_id",
    "Descricao": "count_group",
    "DtInicio": "started_at",
    "DtFim": "ended_at",
    "IdUsuario": "worker_id",
    "Codigo": "item_code",
    "CriacaoInventario": "created_at",
    "Usuario": "worker",
    "CodigoFabricante": "maker_code",
    "filial": "branch",
}

# Raw picking column -> prepared name.
PICK_RENAMES = {
    "IdSeparar": "pick_id",
    "IdUsuario": "worker_id",
    "DtInicioColetor": "scan_started_at",
    "DtFimColetor": "scan_ended_at",
    "DtInicioSeparacao": "pick_started_at",
    "Codigo": "item_code",
    "Nome": "worker",
    "Produto": "product",
    "CodigoFabricante": "maker_code",
    "filial": "branch",
}


def rename_known(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename the mapped columns that exist and keep the rest."""
    present = {src: dst for src, dst in renames.items() if src in df.columns}
    return df.withColumnsRenamed(present) if present else df


def _types(df: DataFrame) -> dict[str, object]:
    return {f.name: f.dataType for f in df.schema.fields}


def _null(name: str, schema) -> Column:
    return F.lit(None).cast(schema[name].dataType).alias(name)


def prepare_movements(df: DataFrame, absent: str = "default", keep_nulls: bool = False) -> DataFrame:
    """Prepare stock movements (raw view columns or already prepared ones).

    ``absent`` decides columns missing from the input: ``"default"`` reads them
    as the prepared form of a null (text 'NONE', quantities 0, multiplier 1)
    except the operation, which defaults to 'PADRAO', so preparing twice
    changes nothing; ``"null"`` leaves every missing column null.
    ``keep_nulls`` leaves null values null instead of 'NONE' or 0 (used when
    re-reading stored prepared rows, whose nulls can only come from a column
    that an older file did not have); a null multiplier still reads 1.
    """
    df = rename_known(df, MOVE_RENAMES)
    types = _types(df)
    target = schemas.PREPARED_MOVES
    out: dict[str, Column] = {}
    ts = (
        lenient_timestamp("data_hora_mov", types["data_hora_mov"]).alias("data_hora_mov")
        if "data_hora_mov" in types
        else _null("data_hora_mov", target)
    )
    for name in target.fieldNames():
        if name in ("data", "ano", "mes"):
            continue
        if name == "data_hora_mov":
            out[name] = ts
        elif name not in types:
            if absent == "default" and name == "operacao":
                out[name] = F.lit(schemas.DEFAULT_OPERATION).alias(name)
            elif absent == "default" and name == "fator_multiplicador":
                out[name] = F.lit(1.0).alias(name)
            elif absent == "default" and name in ("qtd", "movimentacoes"):
                out[name] = F.lit(0.0).alias(name)
            elif absent == "default" and name in MOVE_TEXT:
                out[name] = F.lit(NULL_UPPER).alias(name)
            else:
                out[name] = _null(name, target)
        elif name in MOVE_TEXT:
            cleaned = F.upper(strip_edges(name)) if keep_nulls else clean_label(name)
            out[name] = cleaned.alias(name)
        elif name in ("qtd", "movimentacoes", "fator_multiplicador"):
            number = lenient_number(name, 1.0 if name == "fator_multiplicador" else 0.0, types[name])
            if keep_nulls and name != "fator_multiplicador":
                number = F.when(F.col(name).isNotNull(), number)
            out[name] = number.alias(name)
        else:
            out[name] = F.col(name).cast(target[name].dataType).alias(name)
    extra = [c for c in df.columns if c not in out and c not in ("data", "ano", "mes")]
    stage = df.select(*out.values(), *extra)
    moved = F.col("data_hora_mov")
    return stage.select(
        *out.keys(),
        F.to_date(moved).alias("data"),
        F.year(moved).alias("ano"),
        F.month(moved).alias("mes"),
        *extra,
    )


def prepare_counts(df: DataFrame) -> DataFrame:
    """Prepare stock-count tasks: lenient timestamps, stripped text (case kept),
    signed duration in minutes and the day the count started."""
    df = rename_known(df, COUNT_RENAMES)
    types = _types(df)
    target = schemas.PREPARED_COUNTS
    cols: dict[str, Column] = {}
    for name in ("count_group_id", "count_group", "started_at", "ended_at", "worker_id", "item_code",
                 "created_at", "worker", "maker_code"):
        if name not in types:
            cols[name] = _null(name, target)
        elif name in ("started_at", "ended_at", "created_at"):
            cols[name] = lenient_timestamp(name, types[name]).alias(name)
        elif name in ("count_group", "item_code", "worker", "maker_code"):
            cols[name] = clean_name(name).alias(name)
        else:
            cols[name] = F.col(name).cast(target[name].dataType).alias(name)
    extra = [c for c in df.columns if c not in cols]
    stage = df.select(*cols.values(), *extra)
    return stage.select(
        *cols.keys(),
        micros_to_minutes(duration_micros("started_at", "ended_at")).alias("minutes"),
        F.to_date("started_at").alias("day"),
        *extra,
    )


def prepare_picks(df: DataFrame) -> DataFrame:
    """Prepare picking lines: stripped text (case kept), scan and full durations in
    minutes, and the day the line's scan started (in both duration modes)."""
    df = rename_known(df, PICK_RENAMES)
    types = _types(df)
    target = schemas.PREPARED_PICKS
    cols: dict[str, Column] = {}
    for name in ("pick_id", "worker_id", "scan_started_at", "scan_ended_at", "pick_started_at", "item_code",
                 "worker", "product", "maker_code", "branch"):
        if name == "branch" and name not in types:
            continue  # a branch filter only restricts tables that have branches
        if name not in types:
            cols[name] = _null(name, target)
        elif name in ("scan_started_at", "scan_ended_at", "pick_started_at"):
            cols[name] = lenient_timestamp(name, types[name]).alias(name)
        elif name in ("item_code", "worker", "product", "maker_code"):
            cols[name] = clean_name(name).alias(name)
        else:
            cols[name] = F.col(name).cast(target[name].dataType).alias(name)
    extra = [c for c in df.columns if c not in cols]
    stage = df.select(*cols.values(), *extra)
    return stage.select(
        *cols.keys(),
        micros_to_minutes(duration_micros("scan_started_at", "scan_ended_at")).alias("scan_minutes"),
        micros_to_minutes(duration_micros("pick_started_at", "scan_ended_at")).alias("full_minutes"),
        F.to_date("scan_started_at").alias("day"),
        *extra,
    )
