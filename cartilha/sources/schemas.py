"""Declared schemas of the raw tables and the correction feeds."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cartilha.domain import LEVEL_COLUMNS

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Tables extracted from the source: the assessment data and its code dictionary.
ASSESSMENT_TABLES = (
    "alfabetizacao",
    "municipios",
    "alunos",
    "metas_brasil",
    "metas_uf",
    "metas_municipios",
)
RAW_TABLES = (*ASSESSMENT_TABLES, "dicionario")

LEVEL_SHARE_FIELDS = dict.fromkeys(LEVEL_COLUMNS, DOUBLE)

# Codes and ids are strings: numeric types would drop leading zeros and silently break joins.
RAW_STUDENTS = schema(
    ano=INT,
    id_municipio=TEXT,
    id_escola=TEXT,
    id_aluno=TEXT,
    caderno=TEXT,
    serie=TEXT,
    rede=TEXT,
    presenca=TEXT,
    preenchimento_caderno=TEXT,
    alfabetizado=TEXT,
    proficiencia=DOUBLE,
    peso_aluno=DOUBLE,
)

_RESULT_FIELDS = {
    "serie": TEXT,
    "rede": TEXT,
    "taxa_alfabetizacao": DOUBLE,
    "media_portugues": DOUBLE,
}
RAW_MUNICIPAL_RESULTS = schema(
    ano=INT, id_municipio=TEXT, **_RESULT_FIELDS, **LEVEL_SHARE_FIELDS
)
RAW_STATE_RESULTS = schema(
    ano=INT, sigla_uf=TEXT, **_RESULT_FIELDS, **LEVEL_SHARE_FIELDS
)

STATE_LOOKUP = schema(codigo_uf=TEXT, sigla_uf=TEXT, regiao=TEXT)

# Two external datasets that add school and municipal context to the assessment.
SCHOOL_CENSUS = schema(
    id_registro=LONG,
    ano=INT,
    id_escola=TEXT,
    id_municipio=TEXT,
    rede=TEXT,
    localizacao=TEXT,
    matriculas=INT,
    docentes=INT,
    docentes_formados=INT,
    recursos=ArrayType(TEXT),
)
SOCIAL_INDICATORS = schema(
    id_registro=LONG,
    id_municipio=TEXT,
    ano=INT,
    indicador=TEXT,
    valor=DOUBLE,
    divulgado_em=TIMESTAMP,
)

_EVENT_METADATA_SCHEMA = schema(
    id_evento=LONG, publicado_em=TIMESTAMP, recebido_em=TIMESTAMP, operacao=TEXT
)
CORRECTABLE_RESULTS = schema(ano=INT, id_municipio=TEXT, **_RESULT_FIELDS)
RESULT_EVENTS = StructType(
    [
        *_EVENT_METADATA_SCHEMA,
        *CORRECTABLE_RESULTS,
        *schema(origem=TEXT, justificativa=TEXT),
    ]
)
STUDENT_EVENTS = StructType([*_EVENT_METADATA_SCHEMA, *RAW_STUDENTS])
TARGET_MESSAGES = schema(id_mensagem=LONG, recebido_em=TIMESTAMP, corpo=TEXT)

# Natural keys, none of which the source enforces. Only one grade is assessed, so results are also
# expected to be unique without the grade column.
RESULT_KEY = ("ano", "id_municipio", "serie", "rede")
REFINED_RESULT_KEY = ("ano", "id_municipio", "serie", "rede_codigo")
NETWORK_RESULT_KEY = ("ano", "id_municipio", "rede")
STUDENT_KEY = ("ano", "id_aluno")
