"""Synthetic tables with frequent nulls, duplicates, ties, skewed keys and malformed values.

Measures are multiples of 0.25 so that floating-point sums are exact in any order.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from cartilha.domain import LEVEL_COLUMNS
from cartilha.plans.gold.tables import SOCIOECONOMIC_COLUMNS
from tests.builders import TARGET_YEARS, TOWN, day, message

MUNICIPALITY_IDS = [
    f"{state}0000{i}" for state in (35, 11, 29, 53) for i in range(1, 7)
]
EDGE_MUNICIPALITY_IDS = [
    None,
    "",
    "3",
    "350000",
    " 3500001",
    "3500001.0",
    "9900001",
    "３５００００１",
    "35😀0001",
]
EDGE_NETWORK_CODES = [None, "0", "1", "4", "5", "6", "9", "3.0", " 3", "Municipal", ""]
EDGE_NETWORK_NAMES = [
    None,
    "municipal",
    "Municipal ",
    "Pública",
    "Pública com Federal",
    "3",
]
EDGE_YEARS = [None, 2022, 2025, 2030, 2031]
EDGE_FLAGS = ["0", "0", "0", None, "S", "", "01"]
EDGE_LEVELS = [
    None,
    "N/D",
    "",
    " 3",
    "4 ",
    "+2",
    "-1",
    "2.0",
    "\t3",
    "３",
    "99999999999",
    "1e1",
]
EDGE_SCORES = [
    None,
    692.75,
    693.0,
    742.75,
    743.0,
    792.75,
    793.0,
    -5.0,
    0.0,
    1000.0,
    1200.0,
]
EDGE_RATES = [None, None, -1.0, 0.0, 100.0, 120.0]
EDGE_RATE_STRINGS = [
    None,
    "",
    "-",
    "55,25",
    "55%",
    " 55.25 ",
    "NaN",
    "1e999",
    "5.5e1",
    ".5",
    "5.",
    "5d",
]


class RandomRowGenerator(random.Random):
    def mostly(self, typical_values: list, edge_values: list, share: float = 0.15):
        return self.choice(edge_values if self.random() < share else typical_values)

    def quarters(self, low: int, high: int) -> list[float]:
        return [self.randint(4 * low, 4 * high) / 4]

    def rows(self, row_factory: Callable[[int], dict], count: int) -> list[dict]:
        """Generate rows, add duplicates and return them in random order."""
        rows = [row_factory(i) for i in range(count)]
        rows += self.choices(rows, k=count // 6)
        return self.sample(rows, len(rows))

    def town(self) -> str | None:
        return (
            TOWN
            if self.random() < 1 / 3
            else self.mostly(MUNICIPALITY_IDS, EDGE_MUNICIPALITY_IDS)
        )

    def state(self) -> str | None:
        return self.mostly(["SP", "RO", "BA", "AC"], [None, "sp", "XX", "SP "])

    def rate(self) -> float | None:
        return self.mostly([50.0, 60.0, *self.quarters(20, 99)], EDGE_RATES)

    def key(self) -> dict:
        return {
            "ano": self.mostly([2023, 2024], EDGE_YEARS),
            "id_municipio": self.town(),
            "serie": self.mostly(["2"], [None, "3", "02"]),
            "rede": self.mostly(["3", "3", "2"], EDGE_NETWORK_CODES),
        }

    def student(self, _: int) -> dict:
        return self.key() | {
            "id_escola": self.mostly([f"00{i}" for i in range(9)], [None, ""]),
            "id_aluno": self.mostly(
                [f"{self.randrange(900):04}"], [None, "", "hot", "hot"]
            ),
            "caderno": self.mostly(["1", "2", "3", "4"], [None, "x" * 3000]),
            "presenca": self.mostly(["1"], EDGE_FLAGS),
            "preenchimento_caderno": self.mostly(["1"], EDGE_FLAGS),
            "alfabetizado": self.mostly(["1"], EDGE_FLAGS, share=0.5),
            "proficiencia": self.mostly(
                self.quarters(620, 820), EDGE_SCORES, share=0.3
            ),
            "peso_aluno": self.mostly([1.0, 1.0, 1.5, 0.25, 4.0], [None, 0.0, -1.0]),
        }

    def result(self, _: int) -> dict:
        populated_columns = self.choice(
            [(), *[LEVEL_COLUMNS] * 2, LEVEL_COLUMNS[8:], LEVEL_COLUMNS[:1]]
        )
        return self.key() | {
            "taxa_alfabetizacao": self.rate(),
            "media_portugues": self.mostly([745.0, *self.quarters(700, 780)], [None]),
            **{
                column: self.mostly(self.quarters(1, 20), [0.0])
                for column in populated_columns
            },
        }

    def state_result(self, index: int) -> dict:
        network = self.mostly(["5", "5", "3"], EDGE_NETWORK_CODES)
        return self.result(index) | {"sigla_uf": self.state(), "rede": network}

    def drifted(self, row: dict) -> dict:
        network = float(row["rede"]) if row["rede"] in ("2", "3", "5") else None
        return row | {
            "rede": self.mostly([network], [3.5, -0.0, 1e19, None]),
            "taxa_alfabetizacao": self.mostly(
                [str(row["taxa_alfabetizacao"])], EDGE_RATE_STRINGS
            ),
            "observacao": self.mostly([None], ["", "revisto"]),
        }

    def target(self, network: str) -> dict:
        return {
            "ano": self.mostly([2023, 2024, 2025], [None]),
            "id_municipio": self.town(),
            "sigla_uf": self.state(),
            "rede": self.mostly([network], [*EDGE_NETWORK_NAMES, "Estadual", "Total"]),
            "taxa_alfabetizacao": self.rate(),
            **{f"meta_alfabetizacao_{year}": self.rate() for year in TARGET_YEARS},
            "nivel_alfabetizacao": self.mostly(
                ["0", "3", "10"], EDGE_LEVELS, share=0.5
            ),
            "percentual_participacao": self.rate(),
        }

    def event(self, event_id: int, row: dict) -> dict:
        published_day = self.choice([0, 31, 31, 60.999999, 61, self.uniform(-3, 100)])
        return row | {
            "id_evento": event_id,
            "publicado_em": day(published_day),
            "recebido_em": day(
                published_day + self.choice([0, 0, 1, 1.000001, -0.5, 30])
            ),
            "operacao": self.mostly(
                ["upsert", "upsert", "delete"], [None, "UPSERT", "ping"]
            ),
            "origem": self.mostly(["retificacao", "correcao_municipal"], [None]),
            "justificativa": self.mostly([None], ['a "b"\nc 😀', ""]),
        }

    def message(self, message_id: int) -> dict:
        fields = {
            "id_municipio": self.mostly([self.town()], [3500001]),
            "rede": self.mostly(["Municipal"], EDGE_NETWORK_NAMES),
            "safra": self.mostly(
                [2023, 2025, 2025, 2026], [None, "2025", 2025.0, 2**31]
            ),
            "ano_meta": self.mostly([2024, 2025, 2030], [None, 2031, True]),
            "meta": self.mostly([self.rate(), 70], ["n/d", "60", [60]]),
        }
        body = json.dumps(
            dict(self.sample(list(fields.items()), self.mostly([5], [4])))
        )
        malformed = [None, "", "  ", body[:-1], f"[{body}]", "null", body + body]
        return message(
            message_id, self.mostly([body], malformed), self.choice([0, 0, 1, 40, 70])
        )

    def census_record(self, record_id: int) -> dict:
        count_columns = ("matriculas", "docentes", "docentes_formados")
        return {
            "id_registro": record_id,
            "ano": self.mostly([2023, 2024], EDGE_YEARS),
            "id_escola": self.mostly([f"{self.randrange(60):03}"], [None]),
            "id_municipio": self.town(),
            "rede": self.mostly(["3", "3", "2"], EDGE_NETWORK_CODES),
            "localizacao": self.mostly(["urbana", "rural"], [None, "Rural", ""]),
            **{
                name: self.mostly([self.randrange(9)], [None, 0, -1])
                for name in count_columns
            },
            "recursos": self.choice(
                [None, [], [None], ["reforco"] * 2, [None, "reforco"]]
            ),
        }

    def social_release(self, record_id: int) -> dict:
        year_start = datetime(self.choice([2023, 2024, 2025]), 1, 1)
        return {
            "id_registro": record_id,
            "id_municipio": self.town(),
            "ano": self.mostly([2022, 2023, 2024], EDGE_YEARS),
            "indicador": self.mostly(
                SOCIOECONOMIC_COLUMNS, [None, "POPULACAO", "area_km2"]
            ),
            "valor": self.rate(),
            "divulgado_em": year_start
            + timedelta(microseconds=self.choice([-1, 0, 10**13])),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = RandomRowGenerator(seed)
    results = gen.rows(gen.result, 200)

    def make_dictionary_entry(_: int) -> dict:
        return {
            "id_tabela": gen.mostly(["uf", "municipio", "alunos"], [None, "outra"]),
            "nome_coluna": gen.mostly(["rede", "serie", "presenca"], [None, "caderno"]),
            "chave": gen.mostly(["1", "2", "3"], [None, "02", "8"]),
            "valor": gen.mostly(["Sim", "sim", "Á"], [None, ""]),
        }

    return {
        "alunos": gen.rows(gen.student, 1500),
        "municipios": results,
        "alfabetizacao": gen.rows(gen.state_result, 30),
        "metas_municipios": gen.rows(lambda _: gen.target("Municipal"), 80),
        "metas_uf": gen.rows(lambda _: gen.target("Pública"), 9),
        "metas_brasil": gen.rows(lambda _: gen.target("Pública"), 7),
        "dicionario": gen.rows(make_dictionary_entry, 30),
        "municipios_reextracao": list(
            map(gen.drifted, results[20:] + gen.rows(gen.result, 20))
        ),
        "eventos_indicador": gen.rows(lambda n: gen.event(n, gen.result(n)), 150),
        "eventos_aluno": gen.rows(lambda n: gen.event(n, gen.student(n)), 400),
        "mensagens_metas": gen.rows(gen.message, 200),
        "censo_escolar": gen.rows(gen.census_record, 200),
        "indicadores_sociais": gen.rows(gen.social_release, 400),
    }
