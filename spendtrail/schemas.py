"""Table layouts of the travel-spending data.

Raw tables mirror the publisher's CSV exports column by column: every field is
text and columns bind by position, so the order below is the file order.
Silver tables are typed and validated projections of them; each silver column
is described by a :class:`Field` that names its raw source, how it is parsed and
the width it may hold.  The operators, checks and reports are all driven by
these specs, so a new export layout only needs a new spec.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

TRIP_ID = "identificador_do_processo_de_viagem"

# Raw export columns, in file order (the CSV binds them by position).
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "raw_viagem": (
        "identificador_do_processo_de_viagem", "numero_da_proposta_pcdp", "situacao",
        "viagem_urgente", "justificativa_urgencia_viagem", "codigo_do_orgao_superior",
        "nome_do_orgao_superior", "codigo_orgao_solicitante", "nome_orgao_solicitante",
        "cpf_viajante", "nome", "cargo", "funcao", "descricao_funcao",
        "periodo_data_de_inicio", "periodo_data_de_fim", "destinos", "motivo",
        "valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos",
    ),
    "raw_trecho": (
        "identificador_do_processo_de_viagem", "numero_da_proposta_pcdp", "sequencia_trecho",
        "origem_data", "origem_pais", "origem_uf", "origem_cidade", "destino_data",
        "destino_pais", "destino_uf", "destino_cidade", "meio_de_transporte",
        "numero_diarias", "missao",
    ),
    "raw_passagem": (
        "identificador_do_processo_de_viagem", "numero_da_proposta_pcdp", "meio_de_transporte",
        "pais_origem_ida", "uf_origem_ida", "cidade_origem_ida", "pais_destino_ida",
        "uf_destino_ida", "cidade_destino_ida", "pais_origem_volta", "uf_origem_volta",
        "cidade_origem_volta", "pais_destino_volta", "uf_destino_volta",
        "cidade_destino_volta", "valor_da_passagem", "taxa_de_servico",
        "data_da_emissao_compra", "hora_da_emissao_compra",
    ),
    "raw_pagamento": (
        "identificador_do_processo_de_viagem", "numero_da_proposta_pcdp",
        "codigo_do_orgao_superior", "nome_do_orgao_superior", "codigo_do_orgao_pagador",
        "nome_do_orgao_pagador", "codigo_da_unidade_gestora_pagadora",
        "nome_da_unidade_gestora_pagadora", "tipo_de_pagamento", "valor",
    ),
}
# A later re-export of trip records has the trip layout.
RAW_COLUMNS["raw_viagem_delta"] = RAW_COLUMNS["raw_viagem"]

# Archive member of each raw table: {year}_{Entity}.csv.
MEMBER_ENTITY = {
    "raw_viagem": "Viagem",
    "raw_trecho": "Trecho",
    "raw_passagem": "Passagem",
    "raw_pagamento": "Pagamento",
}

CHILD_TABLES = ("raw_trecho", "raw_passagem", "raw_pagamento")
LOAD_TABLES = ("raw_viagem",) + CHILD_TABLES


def raw_schema(table: str) -> StructType:
    """All-text schema of a raw export."""
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])


def member_name(table: str, year: int) -> str:
    return f"{year}_{MEMBER_ENTITY[table]}.csv"


@dataclass(frozen=True)
class Field:
    """One silver column: its raw source, how it is parsed and its declared width."""

    name: str
    source: str
    kind: str = "text"  # text | amount | date | sequence
    width: int | None = None
    non_negative: bool = False


@dataclass(frozen=True)
class SilverSpec:
    table: str
    raw_table: str
    fields: tuple[Field, ...]
    surrogate_key: str | None = None

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]

    def field(self, name: str) -> Field:
        return next(f for f in self.fields if f.name == name)


TRIPS = SilverSpec("silver_viagem", "raw_viagem", (
    Field("id_viagem", TRIP_ID, width=20),
    Field("num_proposta", "numero_da_proposta_pcdp", width=20),
    Field("situacao", "situacao", width=50),
    Field("viagem_urgente", "viagem_urgente", width=5),
    Field("cod_orgao_superior", "codigo_do_orgao_superior", width=20),
    Field("nome_orgao_superior", "nome_do_orgao_superior", width=255),
    Field("nome_viajante", "nome", width=255),
    Field("cargo", "cargo", width=255),
    Field("data_inicio", "periodo_data_de_inicio", "date"),
    Field("data_fim", "periodo_data_de_fim", "date"),
    Field("destinos", "destinos", width=4000),
    Field("motivo", "motivo", width=4000),
    Field("valor_diarias", "valor_diarias", "amount", non_negative=True),
    Field("valor_passagens", "valor_passagens", "amount"),
    Field("valor_devolucao", "valor_devolucao", "amount"),
    Field("valor_outros_gastos", "valor_outros_gastos", "amount"),
))

TICKETS = SilverSpec("silver_passagem", "raw_passagem", (
    Field("id_viagem", TRIP_ID, width=20),
    Field("meio_transporte", "meio_de_transporte", width=50),
    Field("pais_origem_ida", "pais_origem_ida", width=60),
    Field("uf_origem_ida", "uf_origem_ida", width=40),
    Field("cidade_origem_ida", "cidade_origem_ida", width=80),
    Field("pais_destino_ida", "pais_destino_ida", width=60),
    Field("uf_destino_ida", "uf_destino_ida", width=40),
    Field("cidade_destino_ida", "cidade_destino_ida", width=80),
    Field("valor_passagem", "valor_da_passagem", "amount", non_negative=True),
    Field("taxa_servico", "taxa_de_servico", "amount", non_negative=True),
    Field("data_emissao", "data_da_emissao_compra", "date"),
), surrogate_key="id_passagem")

PAYMENTS = SilverSpec("silver_pagamento", "raw_pagamento", (
    Field("id_viagem", TRIP_ID, width=20),
    Field("num_proposta", "numero_da_proposta_pcdp", width=20),
    Field("nome_orgao_pagador", "nome_do_orgao_pagador", width=255),
    Field("nome_ug_pagadora", "nome_da_unidade_gestora_pagadora", width=255),
    Field("tipo_pagamento", "tipo_de_pagamento", width=50),
    Field("valor", "valor", "amount", non_negative=True),
), surrogate_key="id_pagamento")

LEGS = SilverSpec("silver_trecho", "raw_trecho", (
    Field("id_viagem", TRIP_ID, width=20),
    Field("sequencia_trecho", "sequencia_trecho", "sequence"),
    Field("origem_data", "origem_data", "date"),
    Field("origem_uf", "origem_uf", width=40),
    Field("origem_cidade", "origem_cidade", width=80),
    Field("destino_data", "destino_data", "date"),
    Field("destino_uf", "destino_uf", width=40),
    Field("destino_cidade", "destino_cidade", width=80),
    Field("meio_transporte", "meio_de_transporte", width=50),
    Field("numero_diarias", "numero_diarias", "amount", non_negative=True),
), surrogate_key="id_trecho")

SPECS: dict[str, SilverSpec] = {s.raw_table: s for s in (TRIPS, TICKETS, PAYMENTS, LEGS)}

# Quality rule names, as they appear in quarantine and audit tables.
RULES = (
    "repeated_id", "invalid_amount", "invalid_date", "invalid_sequence",
    "negative_amount", "too_long", "repeated_sequence",
)
ORPHAN_RULE = "orphan"

# Export year of the trip records.
EXPORT_YEAR = 2025
