"""Definitions of the four gold tables and the external context table, all partitioned by year."""

from cartilha.sources.lake import GOLD, Table
from cartilha.sources.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, schema

INDICATOR = Table(
    GOLD,
    "indicador_municipio",
    "One literacy figure per municipality, year and network.",
    schema(
        ano=INT,
        id_municipio=TEXT,
        rede_codigo=TEXT,
        rede_nome=TEXT,
        sigla_uf=TEXT,
        regiao=TEXT,
        source_rows=LONG,
        taxa_alfabetizacao=DOUBLE,
        media_portugues=DOUBLE,
        tem_distribuicao_nivel=BOOLEAN,
        tem_registro_meta=BOOLEAN,
    ),
    partition_by=("ano",),
)

GAPS = Table(
    GOLD,
    "meta_vs_resultado",
    "Distance to each year's target, for municipalities, states and the country.",
    schema(
        nivel_territorial=TEXT,
        entity_id=TEXT,
        ano=INT,
        taxa_alfabetizacao=DOUBLE,
        meta_alfabetizacao=DOUBLE,
        distancia_meta=DOUBLE,
        atingiu_meta=BOOLEAN,
        situacao_meta=TEXT,
    ),
    partition_by=("ano",),
)

PANEL = Table(
    GOLD,
    "evolucao_temporal",
    "Every municipal network in every year, observed or not.",
    schema(
        id_municipio=TEXT,
        ano=INT,
        sigla_uf=TEXT,
        observed=BOOLEAN,
        taxa_alfabetizacao=DOUBLE,
        previous_rate=DOUBLE,
        rate_change=DOUBLE,
        complete_series=BOOLEAN,
    ),
    partition_by=("ano",),
)

FEATURES = Table(
    GOLD,
    "features_ml",
    "Model features by municipal network and year.",
    schema(
        id_municipio=TEXT,
        ano=INT,
        regiao=TEXT,
        taxa_alfabetizacao=DOUBLE,
        media_portugues=DOUBLE,
        previous_rate=DOUBLE,
        students=LONG,
        schools=LONG,
        participation_pct=DOUBLE,
        near_cut_pct=DOUBLE,
        next_target=DOUBLE,
    ),
    partition_by=("ano",),
)

GOLD_TABLES = (INDICATOR, GAPS, PANEL, FEATURES)

SOCIOECONOMIC_COLUMNS = (
    "populacao",
    "renda_per_capita",
    "pobreza_pct",
    "analfabetismo_adulto_pct",
)
CONTEXT = Table(
    GOLD,
    "contexto_municipio",
    "Census and socio-economic figures by municipal network and year, as known at the year's end.",
    schema(
        id_municipio=TEXT,
        ano=INT,
        census_schools=LONG,
        enrolled=LONG,
        rural_pct=DOUBLE,
        tutoring_pct=DOUBLE,
        trained_pct=DOUBLE,
        **dict.fromkeys(SOCIOECONOMIC_COLUMNS, DOUBLE),
    ),
    partition_by=("ano",),
)
