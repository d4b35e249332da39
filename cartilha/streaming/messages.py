"""Parse and apply raw messages, each of which revises one municipal target."""

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.domain import MUNICIPAL_NETWORK, NETWORK_NAMES
from cartilha.functions import strict_json
from cartilha.functions.codes import first_match
from cartilha.operators.conform import conform_to_schema
from cartilha.operators.frames import union_all
from cartilha.operators.ordering import greatest_per_key
from cartilha.plans.silver.targets import (
    MUNICIPAL_TARGET_LEVEL,
    filter_municipal_network_targets,
    get_latest_targets,
    get_target_years,
)
from cartilha.session import run_concurrently
from cartilha.sources.bucketed import BucketedTable
from cartilha.sources.event_log import EventLog
from cartilha.sources.lake import SILVER, Lake
from cartilha.sources.readers import Source
from cartilha.sources.schemas import (
    DOUBLE,
    INT,
    LONG,
    TARGET_MESSAGES,
    TEXT,
    TIMESTAMP,
    schema,
)
from cartilha.sources.scratch import temporary
from cartilha.streaming.consumer import Consumer

ACCEPTED = "accepted"
PAYLOAD_SCHEMA = schema(
    id_municipio=TEXT, rede=TEXT, safra=INT, ano_meta=INT, meta=DOUBLE
)
ACCEPTED_MESSAGES = StructType(
    [*schema(id_mensagem=LONG, recebido_em=TIMESTAMP), *PAYLOAD_SCHEMA]
)
REJECTED_MESSAGES = StructType([*TARGET_MESSAGES, *schema(status=TEXT)])
CURRENT_TARGETS = schema(
    id_municipio=TEXT,
    ano_meta=INT,
    safra=INT,
    meta_alfabetizacao=DOUBLE,
    id_mensagem=LONG,
    recebido_em=TIMESTAMP,
)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the five typed fields. Nothing is coerced, trimmed or range-checked."""

    def get_field(name: str) -> Column:
        return F.try_element_at("_members", F.lit(name))

    required_fields = {
        "id_municipio": strict_json.as_text(get_field("id_municipio")),
        "rede": strict_json.as_text(get_field("rede")),
        "safra": strict_json.as_integer(get_field("safra")),
        "ano_meta": strict_json.as_integer(get_field("ano_meta")),
    }
    is_missing_required = F.expr(
        " OR ".join(f"{name} IS NULL" for name in required_fields)
    )
    has_invalid_target = F.col("meta").isNull() & ~strict_json.is_null_or_absent(
        get_field("meta")
    )
    status = first_match(
        {
            "empty": F.col("corpo").isNull() | (F.trim("corpo") == ""),
            "not_an_object": F.col("_members").isNull(),
            "bad_field": is_missing_required | has_invalid_target,
        },
        otherwise=ACCEPTED,
    )
    return (
        messages.withColumn("_members", strict_json.parse_object(F.col("corpo")))
        .withColumns(
            {**required_fields, "meta": strict_json.as_number(get_field("meta"))}
        )
        .withColumn("status", status)
        .drop("_members")
    )


class MessageConsumer(Consumer):
    """Parses each micro-batch once and quarantines invalid messages with their body and reason."""

    feed = TARGET_MESSAGES

    def __init__(self, lake: Lake):
        super().__init__(lake)
        path = self.path("quarentena")
        self.quarantine = EventLog(self.spark, path, REJECTED_MESSAGES, "id_mensagem")

    @abstractmethod
    def accept(self, messages: DataFrame) -> None:
        """Process the valid messages of a micro-batch."""

    def prepare(self, events: DataFrame) -> DataFrame:
        # Parsing costs far more than reading, so don't let a low file count limit parallelism.
        return events.repartition(self.spark.sparkContext.defaultParallelism)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Duplicate keys are valid JSON; the last value is used. Set this on the batch's session,
        # because the stream runs in its own.
        batch.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        is_valid = F.col("status") == ACCEPTED
        rejected_body = F.when(~is_valid, F.col("corpo"))
        with temporary(
            parse_messages(batch).withColumn("corpo", rejected_body)
        ) as parsed:
            run_concurrently(
                self.spark,
                lambda: self.accept(parsed.filter(is_valid).drop("corpo")),
                lambda: self.quarantine.append(parsed.filter(~is_valid)),
            )


class MessageParsing(MessageConsumer):
    """Writes valid, deduplicated messages to a typed table."""

    folder = (SILVER, "streaming", "mensagens_metas")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.typed = EventLog(
            self.spark, self.path("aceitas"), ACCEPTED_MESSAGES, "id_mensagem"
        )

    def accept(self, messages: DataFrame) -> None:
        self.typed.append(messages)

    def read(self) -> DataFrame:
        accepted = self.typed.read().withColumn("status", F.lit(ACCEPTED))
        messages = union_all([accepted, self.quarantine.read()])
        return messages.select("id_mensagem", "status", *PAYLOAD_SCHEMA.names)


class TargetRevisions(MessageConsumer):
    """Upserts revisions into the long-format municipal targets table, keeping the latest vintage.

    Within a vintage, the latest message takes precedence. Seeded rows have a null timestamp, so
    any message of the same vintage supersedes them.
    """

    folder = (SILVER, "streaming", "metas_municipios")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        self.targets = BucketedTable(
            self.spark, self.path("table"), ["id_municipio", "ano_meta"]
        )

    def seed(self, raw: Source) -> None:
        if not self.targets.exists:
            wide_targets = raw.table(MUNICIPAL_TARGET_LEVEL.table)
            long_targets = filter_municipal_network_targets(
                get_latest_targets(wide_targets, MUNICIPAL_TARGET_LEVEL)
            )
            baseline = conform_to_schema(long_targets, CURRENT_TARGETS)
            self.targets.create(
                CURRENT_TARGETS,
                wide_targets.count() * len(get_target_years(wide_targets)),
                baseline,
            )

    def accept(self, messages: DataFrame) -> None:
        municipal_messages = messages.filter(
            F.col("rede") == NETWORK_NAMES[MUNICIPAL_NETWORK]
        )
        revisions = municipal_messages.withColumnRenamed("meta", "meta_alfabetizacao")
        self.targets.merge(revisions, self.prevailing)

    def prevailing(self, candidates: DataFrame) -> DataFrame:
        order_columns = ["safra", "recebido_em", "id_mensagem"]
        return greatest_per_key(candidates, self.targets.key, order_columns)

    def read(self) -> DataFrame:
        return self.targets.read().drop("recebido_em")
