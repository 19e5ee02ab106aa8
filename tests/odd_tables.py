"""Small synthetic versions of all input tables, designed to cover edge cases.

Values are sampled from short lists of edge cases, so that groups, ties, duplicate keys and
nulls occur throughout.
"""

import json
import random

from jobtide.defaults import build_default_rules
from tests.builders import (
    DE,
    GB_SEGMENT,
    at,
    label,
    line,
    page,
    make_posting,
    seen,
    make_segments,
    skill,
)

UNLISTED_SEGMENT = {"search_country": "fr ", "search_role": "ml/ops=100%"}
OTHER_DE_SEGMENT = {"search_country": "de", "search_role": "ai_engineer"}

_LONG_TEXT = " ".join(f"word{n}" for n in range(30))
_TITLES = [
    None,
    "",
    "  ",
    "\t",
    "Engineer (m/w/d)",
    " ENGINEER m-w-d",
    "b2b 100% remote",
    "工程师",
]
_COMPANIES = [
    None,
    " ",
    "Müller GmbH",
    "MÜLLER gmbh ",
    "İzmir Ltd",
    "Quorvane",
    "Quorvane",
    "🙂",
]
_LOCATIONS = [None, "", "Berlin", " Berlin", "BERLIN", "Hauptstraße", " ", "Köln"]
_DESCRIPTIONS = [
    None,
    "  ",
    "***",
    "Pyrrel, ZQL and Prisk-BI",
    "pyrrel zql and prisk bi!",
    "We use Flarn and pyrrel",
    "We use flarn and Pyrrel.",
    "NoZQL, q++, featrix, model-keep\nmodel  keep",
    f"{_LONG_TEXT} pyrrel",
    f"{_LONG_TEXT} flarn flarn",
    f"Kavrik {_LONG_TEXT}",
]
_SALARY_RANGES = [
    (None, None),
    (0, 5),
    (400, 500),
    (50_000, None),
    (50_000, 70_000),
    ("61000.55", 61_001),
]
_MALFORMED_LINES = [
    '{"id": "1", "title": "cut',
    "[]",
    '{"id": null}',
    '{"id": 1, "created": "soon"}',
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice
    segments = [DE, DE, GB_SEGMENT, GB_SEGMENT, OTHER_DE_SEGMENT, UNLISTED_SEGMENT]
    days = [-20, -1, 0, 5, 12, 14, 21, 22, 29, 30]

    def random_posting(job_id, source) -> dict:
        extra_fields = {
            choice(["Id", "remote", "a.b"]): choice([None, 1, 2.5, "3", True, [], {}])
        }
        return make_posting(
            job_id,
            choice(days),
            choice(segments),
            choice(_SALARY_RANGES),
            source=source,
            job_title=choice(_TITLES[3:6] if rng.random() < 0.7 else _TITLES),
            company_name=choice(_COMPANIES),
            location=choice(_LOCATIONS),
            description=choice(_DESCRIPTIONS),
            currency=choice([None, "", "EUR", " eur"]),
            created_at=choice([None, at(1, 23.9), at(-30_000, 1)]),
            raw_json=choice(
                [json.dumps({"id": job_id, **extra_fields})] * 5 + ["17", "{"]
            ),
        )

    def random_observation(job_id, source) -> dict:
        day_num = choice(days)
        observed_at = at(day_num + choice([0, 0, 0, 9]), choice([0, 12]))
        return seen(
            job_id, day_num, choice(segments), source=source, observed_at=observed_at
        )

    def random_payload() -> dict:
        return {
            "id": choice([str, int])(rng.randrange(60, 100)),
            "title": choice(_TITLES),
            "company": choice([None, {}, {"display_name": choice(_COMPANIES)}]),
            "description": choice(_DESCRIPTIONS),
            "salary_min": choice([None, 10, "10.005", 10.004]),
            "created": choice(
                [None, "2026-01-03T23:30:00-02:00", "2026-01-03T10:00:00"]
            ),
            "unknown": [1, {"ß": None}],
        }

    def inject_nulls_and_duplicates(rows: list[dict]) -> list[dict]:
        for row in rng.sample(rows, len(rows) // 3):
            row[choice(sorted(row.keys() - {"id"}))] = None
        return rows + rng.choices(rows, k=10)

    def deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
        return list(
            {tuple(row[name] for name in key_columns): row for row in rows}.values()
        )

    sources = ["feed_a", "feed_b"]
    observations = [
        random_observation(rng.randrange(5, 85), choice(sources)) for _ in range(500)
    ]
    lines = [
        line(random_payload(), choice([30, 33, 34]), choice(segments))
        for _ in range(90)
    ]
    lines += [
        line(text, 34, choice([DE, UNLISTED_SEGMENT])) for text in _MALFORMED_LINES
    ]
    lines += [
        line(blank, day_num, GB_SEGMENT)
        for blank in ("", " \t")
        for day_num in (33, 35)
    ]
    pages = [
        page(
            n,
            {
                "count": choice([None, n]),
                "results": [random_payload()] * choice([0, 1, 2]),
            },
            day_num,
            segment,
        )
        for day_num, segment in (
            (33, DE),
            (36, DE),
            (36, GB_SEGMENT),
            (36, UNLISTED_SEGMENT),
        )
        for n in range(1, 12)
    ]
    pages += [
        page(1, {}, 30, GB_SEGMENT),
        page(12, None, 36, GB_SEGMENT, http_status=None),
    ]
    pages += [page(1, '{"results": [', 33, DE, run_started_at=at(33, 20))]
    skill_dictionary = [
        skill("pyrrel"),
        skill("zql", "ZQL"),
        skill("prisk bi", "Prisk BI", "bi"),
        skill("q++"),
        skill("featrik", "featr%", "unlabelled"),
        skill('model "keep", 2go ', "model_keep", "bi"),
        skill("flarn"),
        skill("last word", "pyrrel_"),
    ]
    postings = [random_posting(n, source) for n in range(80) for source in sources]
    # The last run is incomplete and contains the same posting under two IDs, with a blank location.
    postings += [
        make_posting(job_id, job_title="b2b Söhne", location=" ") for job_id in "xy"
    ]
    observations += [seen(job_id, 31) for job_id in ("x", "y", 7, "uncatalogued")]
    return {
        "job_postings": postings,
        "job_posting_observations": deduplicate(
            observations, "source", "job_id", "extract_date", *DE
        ),
        "exported_postings": inject_nulls_and_duplicates(
            [random_posting(rng.randrange(70, 95), choice(sources)) for _ in range(60)]
            + [make_posting(99, pay=(2, 1))]
        ),
        "exported_observations": inject_nulls_and_duplicates(
            [
                random_observation(rng.randrange(78, 84), choice(sources))
                for _ in range(150)
            ]
            + [seen(99)]
        ),
        "archive_lines": lines,
        "search_pages": pages,
        "search_segments": make_segments(GB_SEGMENT, DE, OTHER_DE_SEGMENT),
        "skill_dictionary": skill_dictionary,
        "skill_taxonomy": skill_dictionary[1:] * 2
        + [
            skill("zql", "nozql", None),
            skill("zql", "NoZQL", "database"),
            skill("kavrik", "zql"),
            skill("anything", "%"),
            skill("no pattern") | {"pattern": None},
        ],
        "display_labels": [
            label("country", "de", "Germany"),
            label("role", "data_engineer", "Data Engineer"),
            label("role", "never_seen", "Never Seen"),
            label("category", "programming", "Programming"),
            label("category", "bi", "BI"),
            label("skill", "zql", "Pyrrel"),
        ],
        "quality_rules": [rule._asdict() for rule in build_default_rules()],
    }
