"""Small synthetic test dataset covering every kind of dirty data the inputs may contain."""

import datetime
import json
import math
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

GOODS = [
    "трубы",
    "валы",
    "колёса",
    "насосы",
    "моторы",
    "ящики",
    "ткани",
    "сверла",
    "фланцы",
]
PRODUCT_ATTRIBUTES = [
    "из стали, с покрытием",
    "из кожи, без покрытия",
    "мощностью не более 30 кВт",
    "мощностью более 30 кВт, но не\u00a0более 75,5 кВт",
    "(кроме новых), объёмом более 325 см3",
]
DETAILS = [
    "новый",
    "мощность 40 кВт",
    "30кВт; 80 кВт",
    "без покрытия",
    "б/у, из пластмассы",
    "объем 450 см³",
    "ручки отсутствуют",
    "не для сушки",
    "5%6%, 1,2,3 кг, а7 кг, 2 года, 1 год, вне более 3 л",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\u00a0\u2009\r\n",
    "я",
    "-",
    "Ёж",
    "еж",
    "a_b café ка\u0301бель 📦 x📦📦y 样品 ٣ кг",
    "  ВАЛЫ\tи\u00a0трубы \n\n из стали\n",
    'он сказал: "да", \\ нет',
    "неразрывное" * 30 + " насосы" * 400,
]
AMOUNTS = [
    "12.5",
    " 7\t",
    ".5",
    "5.",
    "-1.5e3",
    "+0",
    "-0",
    "12,5",
    "15d",
    "NaN",
    "1e999",
    "",
    None,
    "0x10",
    "7\u00a0",
]
SCORERS = ("lexical", "semantic")
EDGE_CASE_SCORES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5]

REGULATION_IDS = [f"R{n}" for n in range(54)] + ["", ' R "x", \\']
DECLARATION_IDS = [f"D{n:09d}" for n in range(87)] + ["", "007", ' D,"1"\n']

STRING = pa.string()
LONG = pa.int64()
DOUBLE = pa.float64()
VECTOR = pa.list_(pa.float32())


def _make_table(records: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, record)) for record in records], pa.schema(types.items())
    )


def regulations(rng: random.Random) -> pa.Table:
    texts = [
        f"{product.capitalize()} {attr}"
        for product in GOODS
        for attr in PRODUCT_ATTRIBUTES
    ]
    codes = [
        f"0{product % 3}0{product}{attr // 2}0{attr}000"
        for product in range(9)
        for attr in range(5)
    ]
    texts += [texts[0], texts[0].upper(), *EDGE_CASE_TEXTS[:9]]
    codes += [
        codes[0],
        None,
        "",
        "0",
        "010",
        "0101 00000",
        "01010000000",
        "٠١٠١٠٠٠٠٠٠",
        "0101000000\n",
        "9" * 10,
        None,
    ]
    context = [
        None,
        "",
        "Сталь и чугун, 5 %",
        "сталь и  чугун, 5 %",
        "Прочие изделия без",
        "покрытия нет",
    ]
    base_rows = zip(REGULATION_IDS, codes, texts, strict=True)
    records = [(*row, rng.choice(context), rng.choice(context)) for row in base_rows]
    return _make_table(
        records,
        regulation_id=STRING,
        code=STRING,
        description=STRING,
        notes=STRING,
        explanation=STRING,
    )


def declarations(rng: random.Random) -> pa.Table:
    texts = [(text, None) for text in EDGE_CASE_TEXTS] + [
        ("Валы", text) for text in EDGE_CASE_TEXTS[:4]
    ]
    texts += [("Моторы стальные", DETAILS[1])] * 20
    texts += [
        (rng.choice(GOODS), DETAILS[n % len(DETAILS)])
        for n in range(len(DECLARATION_IDS) - len(texts))
    ]
    records = [
        (
            declaration_id,
            *text,
            rng.choice(["ИМ"] * 6 + ["им", None]),
            {3: "JPY", 7: "XXX"}.get(
                index, rng.choice(["USD"] * 5 + ["EUR", "", None])
            ),
            rng.choice([None] * 6 + ["056", ""]),
            AMOUNTS[index] if index < len(AMOUNTS) else str(rng.randrange(40) / 4),
            "10",
            None,
            f"1/{index}",
            rng.choice([1, 2, None]),
            rng.choice([True, False, None]),
            rng.choice([None, [], ['РД-1/"2"', None], ["РД-3"]]),
        )
        for index, (declaration_id, text) in enumerate(zip(DECLARATION_IDS, texts))
    ]
    str_cols = dict.fromkeys(
        "declaration_id g31_1 desc_extention g011 g221 g34 g42 gd0 gd00 nd".split(),
        STRING,
    )
    return _make_table(
        records,
        **str_cols,
        g32=LONG,
        has_acceptance_docs=pa.bool_(),
        permitting_docs=pa.list_(STRING),
    )


def declaration_feed(rng: random.Random) -> pa.Table:
    valid = '{"declaration_id": "X", "G31_1": "трубы"}'
    lines = [
        None,
        "",
        " \u00a0",
        "null",
        "17",
        '"text"',
        "[]",
        f"[{valid}]",
        valid[:-1],
        valid[:9],
        "<error/>",
        "{}",
    ]
    lines += [
        f"{valid} x",
        f"{valid}{valid}",
        f"{valid},{valid}",
        f"{valid}]",
        valid.replace('"', "'"),
        f" {valid}\t",
    ]
    payloads = [
        {"declaration_id": None, "G31_1": "валы", "permitting_docs": '["only text"]'},
        {
            "declaration_id": "",
            "desc_extention": " ",
            "G32": "many",
            "permitting_docs": "none",
        },
        {
            "declaration_id": 800,
            "G34": "007",
            "G42": 12,
            "permitting_docs": [1, None, {"a": []}],
            "checksum": "1",
        },
        {
            "sender": {"G31_1": "черновик", "declaration_id": "Z"},
            "declaration_id": "Y",
            "g31_1": "не тот ключ",
        },
        {
            "declaration_id": DECLARATION_IDS[0],
            "G31_1": None,
            "desc_extention": None,
            "G011": "ЭК",
        },
        {"declaration_id": DECLARATION_IDS[1], "G31_1": None, "desc_extention": None},
        {
            "declaration_id": DECLARATION_IDS[20],
            "G31_1": "Моторы стальные",
            "desc_extention": DETAILS[1],
        },
        {"declaration_id": DECLARATION_IDS[21], "G31_1": "Моторы стальные"},
    ]
    for declaration_id in ["N1"] * 20 + DECLARATION_IDS[40:46] * 2:
        text_fields = {
            "G31_1": rng.choice(GOODS),
            "desc_extention": rng.choice(DETAILS),
        }
        payloads.append({"declaration_id": declaration_id, **text_fields})
    lines += [
        json.dumps(record, ensure_ascii=rng.random() < 0.5) for record in payloads
    ]
    timestamps = [
        None,
        *(
            datetime.datetime(2025, 3, day, hour)
            for day in (1, 2, 9)
            for hour in (0, 23)
        ),
    ]
    records = [
        (3 * index, rng.choice(timestamps), line) for index, line in enumerate(lines)
    ]
    return _make_table(
        records + rng.sample(records, 20),
        line_id=LONG,
        sent_at=pa.timestamp("us"),
        line=STRING,
    )


def tariff_lines(rng: random.Random) -> pa.Table:
    lines = [
        None,
        "",
        "код | название",
        "0 | один",
        "01234567890 | одиннадцать",
        "0202",
        " 0000000000\u00a0",
        "02 |",
    ]
    lines += [
        "00 | Металлы:",
        "\t01\u00a0|\u00a0– – Машины ::",
        "0000 | —- Металлы",
        "0101| : ",
        "010100 | валы | шт",
    ]
    lines += ["0003 | насосы", "000300 | Металлы", "000310 | из кожи:\n"]
    lines += ["0101 | позже", "00 | позже", "0101000000 | вал"]
    return _make_table(
        [(7 * index, line) for index, line in enumerate(lines + lines[8:])],
        line_no=LONG,
        line=STRING,
    )


def label_sheet(rng: random.Random) -> pa.Table:
    records = [
        (
            declaration_id,
            rng.choice(["dev"] * 6 + ["holdout"] * 3 + ["Dev"]),
            rng.choice(["random", "numbers"]),
            rng.choice([*REGULATION_IDS[:12], *REGULATION_IDS[45:48], None, "R404"]),
            rng.choice(["high", "high", "medium", "low", "LOW", "All", None]),
            rng.choice([None, "", "R1"]),
            rng.choice([None, "", " \u00a0", ' a, "b"\nc\\', "one\r\ntwo", "#null"]),
        )
        for declaration_id in [*DECLARATION_IDS[1::2], "D404"]
    ]
    cols = "declaration_id split selection_type expected_regulation_id confidence alternative_regulation_id rationale"
    return _make_table(records, **dict.fromkeys(cols.split(), STRING))


def run_rankings(rng: random.Random) -> pa.Table:
    def make_ranking(run_name: str, declaration_id: str | None) -> list[list]:
        scores = sorted(
            (rng.choice([0.0, round(rng.random(), 1)]) for _ in range(10)), reverse=True
        )
        regulation_ids = rng.sample(REGULATION_IDS[:14] + REGULATION_IDS[-11:], 10)
        scale = rng.choice([1, 1, 1, 0])
        return [
            [declaration_id, i + 1, regulation_ids[i], scores[i] * scale, run_name]
            for i in range(10)
        ]

    def corrupt_ranking(ranking: list[list]) -> list[list]:
        faults = [
            [None],
            [None, 0, 3, 12, 70_000],
            [None, "R404", "R1"],
            EDGE_CASE_SCORES,
        ]
        column, values = rng.choice(list(enumerate(faults)))
        rng.choice(ranking)[column] = rng.choice(values)
        return rng.choice(
            [ranking, ranking, ranking, ranking[1:], ranking + ranking[:1]]
        )

    rankings = [
        make_ranking(run, decl_id)
        for run in ("baseline", "challenger")
        for decl_id in DECLARATION_IDS
    ]
    rankings += [make_ranking("007/a=b", decl_id) for decl_id in DECLARATION_IDS[:30]]
    rankings += [
        make_ranking("live", decl_id)
        for decl_id in DECLARATION_IDS + [DECLARATION_IDS[1]] * 150
    ]
    rankings += [
        corrupt_ranking(make_ranking("broker", decl_id)) for decl_id in DECLARATION_IDS
    ]
    rankings += [make_ranking("broker", "D404"), make_ranking("lost", None)]
    records = [row for ranking in rankings for row in ranking]
    return _make_table(
        records,
        declaration_id=STRING,
        rank=pa.int32(),
        regulation_id=STRING,
        score=DOUBLE,
        run_name=STRING,
    )


def run_submissions(rng: random.Random) -> pa.Table:
    records = [
        (1, "a", "old", "live"),
        (2, "A", "x", "pending"),
        (5, "a", None, "broker"),
        (3, "b", '"y"', "broker"),
    ]
    return _make_table(
        records,
        submission_no=LONG,
        experiment=STRING,
        configuration=STRING,
        run_name=STRING,
    )


def pair_scores(rng: random.Random) -> pa.Table:
    records = []
    for index, declaration_id in enumerate([*DECLARATION_IDS, None]):
        candidates = rng.sample(REGULATION_IDS[:14], rng.choice([1, 4, 5, 13]))
        if index == 1:
            candidates = [f"R{n}" for n in range(300)]
        low, high = rng.choice([(0, 9), (0, 9), (-4, 5), (0, 0), (-9, -1)])
        score_rows = [
            [declaration_id, r, scorer, rng.randint(low, high) / 8]
            for r in candidates
            for scorer in SCORERS
        ]
        fault_case = index % 20
        if fault_case in (3, 4):
            score_rows[0][3] = rng.choice(EDGE_CASE_SCORES)
        extra_rows = {
            5: [score_rows[0]],
            6: [[*score_rows[0][:3], 7.0]],
            7: [[declaration_id, None, "lexical", 1.0]],
        }
        extra_rows |= {
            8: [[declaration_id, "R50", "semantic", 1.0]],
            9: [[declaration_id, "R1", "third", 1.0]],
        }
        records += score_rows + extra_rows.get(fault_case, [])
    return _make_table(
        records,
        declaration_id=STRING,
        regulation_id=STRING,
        scorer=STRING,
        score=DOUBLE,
    )


def _make_vector_table(
    rng: random.Random, ids: list[str], **types: pa.DataType
) -> pa.Table:
    vectors = (
        np.random.default_rng(rng.randrange(1000)).normal(size=(len(ids), 384)).tolist()
    )
    bad = [
        [1.0] * 128,
        [],
        [0.0] * 384,
        *([value] + [1.0] * 383 for value in (None, math.nan, math.inf, -math.inf)),
    ]
    collinear_vectors = [vectors[-1], vectors[-1], [4 * value for value in vectors[-1]]]
    invalid_vectors = bad if "weights" in types else [None, *bad]
    return _make_table(
        list(zip(ids, [*invalid_vectors, *collinear_vectors, *vectors])), **types
    )


def encoder_words(rng: random.Random) -> pa.Table:
    words = [
        "из",
        "не",
        "без",
        "более",
        "квт",
        "еж",
        "30",
        "query",
        "passage",
        "см³",
        "a_b",
        "стали",
        "кожи",
        *GOODS,
    ]
    return _make_vector_table(rng, words, word=STRING, weights=VECTOR)


def declaration_vectors(rng: random.Random) -> pa.Table:
    return _make_vector_table(
        rng, [*DECLARATION_IDS[7:], "D404"], declaration_id=STRING, embedding=VECTOR
    )


def regulation_vectors(rng: random.Random) -> pa.Table:
    return _make_vector_table(
        rng, REGULATION_IDS, regulation_id=STRING, embedding=VECTOR
    )


def documents(rng: random.Random) -> pa.Table:
    """Generate a corpus where most terms occur in over half of the documents, making BM25's mean IDF negative."""
    texts = [
        " ".join(rng.choices(GOODS[:4], k=rng.randint(3, 12))) for _ in range(200)
    ] + [None, "", "я"] * 4
    return _make_table(list(enumerate(texts, start=-3)), doc_id=LONG, text=STRING)


def benchmark(rng: random.Random) -> pa.Table:
    return _make_table(
        list(enumerate([None, "сурими", "ТРУБЫ", "вал валы валы насосы", "я"])),
        item_id=LONG,
        text=STRING,
    )


TABLE_GENERATORS = (
    regulations,
    declarations,
    declaration_feed,
    tariff_lines,
    label_sheet,
    run_rankings,
    run_submissions,
    pair_scores,
    encoder_words,
    declaration_vectors,
    regulation_vectors,
    documents,
    benchmark,
)


def write_all_tables(output_dir: Path) -> None:
    """Write every table to Parquet with its rows shuffled."""
    for generate_table in TABLE_GENERATORS:
        table = generate_table(random.Random(generate_table.__name__))
        shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
        pq.write_table(shuffled, output_dir / f"{generate_table.__name__}.parquet")
