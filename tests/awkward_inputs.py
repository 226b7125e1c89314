"""Small input tables in which nearly every row covers an edge case. All data is synthetic."""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakestar.sources.inputs import SCHEMAS

ABSENT = object()

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
IDS = [
    *(f"org/m{n}" for n in range(30)),
    "",
    " org/m1",
    "ORG/m1",
    "a-b",
    "é",
    "é",
    "～",
    "\U0001f600",
]
AUTHORS = [
    "lab",
    "Lab",
    "x-university",
    "academic",
    "",
    " ",
    "All",
    "Unknown",
    "～",
    "\U0001f600",
    None,
    ABSENT,
]
TASKS = [
    "text-generation",
    "fill-mask",
    "robotics",
    "text-to-speech",
    " Fill-Mask",
    "",
    "multimodal",
    None,
    ABSENT,
]
LIBRARIES = [
    "torchy",
    "Torchy ",
    "\ttorchy",
    "flow",
    "ÉCLAIR",
    "unknown",
    "",
    " ",
    7,
    True,
    None,
    ABSENT,
]
DOWNLOADS = [
    *(
        100,
        100,
        101,
        300,
        9_999,
        10_000,
        99_999,
        100_000,
        1_000_000,
        2_000_000,
        10**8,
        2**40,
    ),
    *(
        99,
        0,
        -5,
        100.9,
        99.9,
        1e3,
        "250",
        "-250",
        "0100",
        "12k",
        "150.5",
        " 150",
        2**64,
        True,
        [500],
        None,
        ABSENT,
    ),
]
LIKES = [0, 1, 1, 3, 17, 2**33, -1, -0.5, 2.5, "4", "", {}, None, ABSENT]
TIMES = [
    *(f"2025-01-{day:02d}T10:00:00.000Z" for day in (1, 5, 9, 20)),
    *(
        "2024-03-10T02:30:00",
        "2024-12-31T23:30:00-01:00",
        "2025-01-01T00:30:00+05:45",
        "2024-02-29",
    ),
    *(
        "2025-02-10T00:00:00.1234569Z",
        "1969-12-31T23:59:59.9999Z",
        "1500-03-01",
        "9999-12-31T00:00:00Z",
    ),
    *(
        "2023-02-29",
        "2025-01-01T24:00:00Z",
        "2025-01-01 10:00:00",
        "2025-01-01\n",
        "soon",
        1735689600,
        None,
        ABSENT,
    ),
]
TAGS = [
    *(
        "text-classification",
        "en",
        "EN",
        "license:open",
        "license:closed",
        ":",
        "",
        None,
        "fill-mask",
    ),
    *(
        "dataset:",
        "dataset:org/m1",
        "dataset:nowhere",
        "base_model:nowhere",
        "～",
        "\U0001f600",
    ),
]
MALFORMED_RECORDS = [
    *(
        "",
        "   ",
        "\t",
        "null",
        "17",
        '"text"',
        '[{"modelId": "listed"}]',
        "{}",
        '{"error": "busy"}',
        "<html>",
    ),
    *(
        '{"modelId": "cut", "id": "cut"',
        '{"modelId": "two"} {"id": "two"}',
        '{"modelId": "tail"} x',
        "{'id': 'q'}",
    ),
    *(
        '{"modelId": "comma"},{}',
        '{"modelid": "case", "ID": "case"}',
        '{"modelId": null, "id": null}',
    ),
    *(
        ' {"modelId": 42, "id": false, "downloads": 500} ',
        '{"cardData": {"modelId": "inner", "id": "inner"}}',
    ),
]
LOAD_TIMES = [
    *(datetime(2024, 12, 29, 7) + timedelta(days=day) for day in range(9)),
    *(
        datetime(2024, 10, 5),
        datetime(2025, 1, 1),
        datetime(2025, 1, 2, 23, 59, 59, 999_999),
        datetime(2025, 2, 1),
    ),
    *(
        datetime(2025, 1, 31, 8, 0, 0, 100),
        datetime(2025, 1, 31, 8, 0, 0, 900),
        datetime(2025, 2, 16, 7),
    ),
    *(datetime(2025, 2, 27), datetime(2025, 3, 9, 2, 30)),
]
DELAYS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (1, 1, 24, 72, -500)
    for micros in (0, 1)
]
LANDED_PATHS = [
    "bronze/models/year=2025/month=03/day=02/first.json",
    "bronze/models/year=2025/month=03/day=02/_second [a+b] 100%.json",
    "bronze/models/year=2025/month=03/day=05/nested/third.json",
    "bronze/models/year=2025/month=03/day=06/outside.json",
    "bronze/models/year=2025/month=01/day=02/0.json",
    "bronze/models/year=2025/month=02/day=30/no-such-day.json",
    "bronze/models/loose.json",
    "bronze/datasets/year=2025/month=03/day=03/first.json",
    "bronze/spaces/year=2025/month=03/day=03/first.json",
]


def tables():
    rng = random.Random(7)
    return {
        "raw_models": _generate_raw_rows(rng, "models", 700),
        "raw_datasets": _generate_raw_rows(rng, "datasets", 120),
        "landing_lines": _generate_landing_lines(rng),
        "catalog_models": [
            _random_catalog_entry(rng, entry_id) for entry_id in IDS[5:]
        ],
        "catalog_datasets": [
            _random_catalog_entry(rng, entry_id) for entry_id in IDS[20:]
        ],
        "task_categories": [
            {
                "pipeline_tag": "text-generation",
                "display_name": ' "A", b\\',
                "description": "",
                "is_generative": True,
            },
            {
                "pipeline_tag": "fill-mask",
                "display_name": "",
                "description": "a\r\nb\rc\nd",
                "is_generative": False,
            },
            {"pipeline_tag": "", "display_name": "null", "description": '""'},
            {
                "pipeline_tag": "#unused",
                "display_name": "\U0001f600",
                "description": '"',
            },
            {
                "pipeline_tag": "pipeline_tag",
                "display_name": "display_name",
                "description": "\\N",
            },
            {"pipeline_tag": "robotics"},
        ],
        "major_labs": [{"author": "lab"}, {"author": "academic"}],
    }


def write(folder, rows_by_table):
    """Write every input table to ``folder`` as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _random_document(rng, ingested_at):
    entry_id = rng.choice(IDS)
    fetched_at = (ingested_at - rng.choice(DELAYS)).isoformat()
    field_options = {
        "id": [entry_id] * 9 + [None],
        "modelId": [entry_id],
        "author": AUTHORS,
        "pipeline_tag": TASKS,
        "library_name": LIBRARIES,
        "paperswithcode_id": ["paper", "other", "", None, ABSENT],
        "downloads": DOWNLOADS[:12] * 3 + DOWNLOADS,
        "likes": LIKES,
        "tags": [rng.choices(TAGS, k=length) for length in (0, 3, 6, 9)]
        + [[1, True], '["en"]', None, ABSENT],
        "createdAt": TIMES,
        "lastModified": TIMES,
        "_ingested_at": [fetched_at] * 10 + ["never", ABSENT],
        "": [1, ABSENT],
    }
    field_values = {
        name: rng.choice(options) for name, options in field_options.items()
    }
    return json.dumps(
        {name: value for name, value in field_values.items() if value is not ABSENT}
    )


def _generate_raw_rows(rng, feed, count):
    rows = []
    for text in [*MALFORMED_RECORDS, None, *[ABSENT] * count]:
        ingested_at = rng.choice(LOAD_TIMES)
        rows.append(
            {
                "raw_data": (
                    _random_document(rng, ingested_at) if text is ABSENT else text
                ),
                "ingested_at": ingested_at if rng.random() > 0.01 else None,
                "source_file": f"bronze/{feed}/{ingested_at:year=%Y/month=%m/day=%d}/{rng.randrange(2)}.json",
            }
        )
    return rows + rng.sample(rows, count // 10)


def _generate_landing_lines(rng):
    rows = []
    for day, path in enumerate(LANDED_PATHS):
        landed_at = datetime(2025, 3, 1) + timedelta(days=day)
        lines = [
            *rng.sample(MALFORMED_RECORDS, 8),
            *[_random_document(rng, landed_at) for _ in range(12)] * 2,
            "",
        ]
        rows += [
            {
                "file_path": path,
                "line_no": line_no,
                "line": line,
                "landed_at": landed_at,
            }
            for line_no, line in enumerate(lines, 1)
        ]
    for name, line in (("blank", ""), ("broken", "<html>")):
        path = f"bronze/datasets/year=2025/month=03/day=04/{name}.json"
        rows.append(
            {
                "file_path": path,
                "line_no": 1,
                "line": line,
                "landed_at": datetime(2025, 3, 4),
            }
        )
    return rows + rng.sample(rows, 30)


def _random_catalog_entry(rng, entry_id):
    def choose_nullable_string(options):
        return rng.choice(
            [option for option in options if option is None or isinstance(option, str)]
        )

    base_model_tags = [
        f"base_model:{base_id}"
        for base_id in rng.choices([*IDS, entry_id], k=rng.choice([0, 1, 1, 2]))
    ]
    return {
        "id": entry_id,
        "model_id": rng.choice([entry_id] * 8 + ["org/m7", None]),
        "author": choose_nullable_string(AUTHORS),
        "pipeline_tag": choose_nullable_string(TASKS),
        "library_name": choose_nullable_string(LIBRARIES),
        "downloads": rng.choice([None, -3, 0, 99, 100, 100, 10_000, 2**40]),
        "likes": rng.choice([None, 0, 5]),
        "tags": rng.choice(
            [
                None,
                [],
                *[base_model_tags + rng.choices(TAGS, k=12) + base_model_tags] * 8,
            ]
        ),
        "created_at": rng.choice(
            [None, datetime(2024, 3, 10, 2, 30), datetime(1500, 3, 1)]
        ),
        "last_modified": rng.choice(
            [None, datetime(2025, 3, 8, 1, 2, 3, 456_789), datetime(2020, 1, 1)]
        ),
        "description": rng.choice(
            [None, "", 'two\nlines\r with "quotes", \\   \x00 \U0001f600']
        ),
        "config": rng.choice(
            [None, {}, {"model_type": "net", "architectures": ["Net", None]}]
        ),
        "paperswithcode_id": rng.choice([None, "paper"]),
    }
