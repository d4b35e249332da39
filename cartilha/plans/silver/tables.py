"""The eight silver tables. Schemas are declared here, never inferred from the data."""

from dataclasses import replace

from pyspark.sql.types import StructType

from cartilha.sources.lake import SILVER, Table
from cartilha.sources.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LEVEL_SHARE_FIELDS,
    TEXT,
    schema,
)

_TERRITORY_FIELDS = {"codigo_uf": TEXT, "sigla_uf": TEXT, "regiao": TEXT}
_NETWORK_FIELDS = {"rede_codigo": TEXT, "rede_nome": TEXT}
_MEASURE_FIELDS = {"taxa_alfabetizacao": DOUBLE, "media_portugues": DOUBLE}
_RESULT_FIELDS = {
    "serie": TEXT,
    **_NETWORK_FIELDS,
    **_MEASURE_FIELDS,
    "tem_distribuicao_nivel": BOOLEAN,
}

TERRITORIES = Table(
    SILVER,
    "dimensoes/dim_territorio",
    "Every municipality id that has a result, with its state and region.",
    schema(id_municipio=TEXT, **_TERRITORY_FIELDS, nome_municipio=TEXT),
    sort_by=("id_municipio",),
)

NETWORKS = Table(
    SILVER,
    "dimensoes/dim_rede",
    "The school networks by code.",
    schema(**_NETWORK_FIELDS, rede_descricao=TEXT),
)

MUNICIPAL_RESULTS = Table(
    SILVER,
    "fatos/fato_indicador_municipio",
    "Published results by municipality, year and network.",
    schema(
        ano=INT,
        id_municipio=TEXT,
        **_TERRITORY_FIELDS,
        **_RESULT_FIELDS,
        **LEVEL_SHARE_FIELDS,
    ),
)

STATE_RESULTS = Table(
    SILVER,
    "fatos/fato_indicador_uf",
    "Published results by state, year and network.",
    schema(ano=INT, sigla_uf=TEXT, regiao=TEXT, **_RESULT_FIELDS, **LEVEL_SHARE_FIELDS),
)

STUDENTS = Table(
    SILVER,
    "fatos/fato_aluno",
    "Students by year. For a rate, take only aluno_valido and weigh by peso_aluno.",
    schema(
        ano=INT,
        id_aluno=TEXT,
        id_municipio=TEXT,
        id_escola=TEXT,
        **_TERRITORY_FIELDS,
        serie=TEXT,
        caderno=TEXT,
        **_NETWORK_FIELDS,
        presente=BOOLEAN,
        prova_preenchida=BOOLEAN,
        aluno_valido=BOOLEAN,
        alfabetizado=BOOLEAN,
        proficiencia=DOUBLE,
        distancia_corte=DOUBLE,
        faixa_proximidade=TEXT,
        peso_aluno=DOUBLE,
    ),
    partition_by=("ano",),
)

# Alternative layout of the same table: costs a shuffle on write but lets readers prune by state.
PARTITIONED_STUDENTS = replace(STUDENTS, partition_by=("ano", "sigla_uf"))

TARGETS = Table(
    SILVER,
    "fatos/fato_meta",
    "The prevailing target by entity, network and ano_meta. safra is its year of publication.",
    schema(
        nivel_territorial=TEXT,
        safra=INT,
        ano_meta=INT,
        id_municipio=TEXT,
        sigla_uf=TEXT,
        **_NETWORK_FIELDS,
        meta_alfabetizacao=DOUBLE,
        taxa_alfabetizacao=DOUBLE,
        percentual_participacao=DOUBLE,
        nivel_alfabetizacao=INT,
    ),
)

INTEGRATION = Table(
    SILVER,
    "integracao/meta_vs_resultado",
    "Municipal-network results beside their targets. atingiu_meta is null without a target.",
    schema(
        ano=INT,
        id_municipio=TEXT,
        **_TERRITORY_FIELDS,
        **_NETWORK_FIELDS,
        **_MEASURE_FIELDS,
        meta_alfabetizacao=DOUBLE,
        nivel_alfabetizacao=INT,
        distancia_meta=DOUBLE,
        atingiu_meta=BOOLEAN,
        situacao_meta=TEXT,
    ),
)

QUARANTINE = Table(
    SILVER,
    "quarentena",
    "The rows of meta_vs_resultado that should have a target and have none.",
    StructType([*INTEGRATION.schema, *schema(motivo_quarentena=TEXT, origem=TEXT)]),
)

SILVER_TABLES = (
    STUDENTS,
    MUNICIPAL_RESULTS,
    STATE_RESULTS,
    TARGETS,
    TERRITORIES,
    NETWORKS,
    INTEGRATION,
    QUARANTINE,
)
