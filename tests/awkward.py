"""Generate a small synthetic warehouse of edge cases that the table schemas permit.

The data covers timestamps at and near every boundary, skewed keys, duplicate rows, deep and cyclic
threads, and deliberately malformed text, response bodies and numbers.
"""

import json
import random
from datetime import datetime

from tests.building import (
    HOUR,
    MINUTE,
    MICROSECOND,
    make_action,
    cast,
    make_feature_row,
    make_model_vector,
    make_reaction,
    record,
    make_response,
    make_vector,
)

START = datetime(2025, 1, 29, 10)
BUSY_WINDOW = datetime(2025, 2, 1, 18)
BOTS = (3, -4)
FIDS = (*BOTS, 0, 2**40, *range(5, 45))

CHANNELS = [
    ("art", "u/art"),
    ("art ", "u/art "),
    ("Art", "u/ART"),
    ("twin", "u/art"),
    ("blank", ""),
    ("lost", None),
    ("marker", "<nil>"),
    ("none", "u/none"),
    *((f"c{n}", f"u/{n}") for n in range(8)),
]
URLS = [*(url for _, url in CHANNELS), "u/1/", "U/2 / ", "u/unknown", None]
TEXTS = [
    *(
        None,
        "",
        " ",
        "<nil>",
        " <nil>",
        "NA",
        "null",
        "#comment",
        '"',
        '""',
        "\\",
        '\\"',
        ",",
    ),
    *(
        "the AND der\r\ndie",
        "el y\rle\net",
        "theory of",
        "¿que?",
        "HTTP://x",
        "see https://x.test",
    ),
    *("ést est", "の、と 그 42", "👩‍🔬" * 107, "😀" * 320, "x" * 321, " edge\t"),
]
CELLS = [None, "", "1", "1.0", "01", "2", "2.00", "-1", "3", "0", "-0"]
BAD_CELLS = ["2.5", " 1", "1\n", "1.", "+1", "1e3", "٣", "one", "1" * 19]
BODIES = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"casts"',
    "<html>",
    '{"casts": null}',
    '{"casts": {}}',
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    casts = _generate_casts(rng)
    hashes = [row["hash"] for row in casts]
    tables = {
        "casts": casts,
        "reactions": _generate_reactions(rng, casts),
        "cast_embeddings": _embeddings(rng, hashes),
    }
    for rows in tables.values():
        rows += [*rng.sample(rows, 80), *[rng.choice(rows)] * 50]
        rng.shuffle(rows)
    return tables | {
        "channels": CHANNELS,
        "feature_rows": _generate_feature_rows(rng, casts),
        "feed_responses": _generate_responses(rng, hashes),
        "trending_casts": _generate_trending_casts(rng, hashes),
        "scheduled_actions": _generate_actions(rng),
        "bot_casts": [
            (
                n,
                rng.choice(BOTS),
                rng.choice([None, "gone", *hashes[:300]]),
                None,
                0,
                99,
            )
            for n in range(600)
        ],
        "profiles": [
            (fid, "old", 1, _random_timestamp(rng) + 30 * MINUTE)
            for fid in (*FIDS[4:20:2], 999)
        ],
        "model_vectors": _model(rng),
        "job_runs": _generate_job_runs(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    hour = rng.choice([*range(10), *range(58, 64), *range(74, 92)])
    return (
        START
        + hour * HOUR
        + rng.choice([0 * MICROSECOND, -MICROSECOND, 15 * MINUTE, 30 * MINUTE])
    )


def _random_arrival_time(rng: random.Random, ts: datetime) -> datetime:
    delay = (
        rng.choice([0, 0, 0, 1, 45, 105, 165, 24 * 60, 40 * 60, -5, -50 * 60]) * MINUTE
    )
    return ts + delay + rng.choice([0, 0, 1, -1]) * MICROSECOND


def _format_batch_tag(ts: datetime) -> str:
    return f"{ts:%Y-%m-%d-%H}"


def _generate_casts(rng: random.Random) -> list[dict]:
    parents = {f"h{n}": None for n in range(1_500)}
    for n in rng.sample(range(1, 1_500), 700):
        parents[f"h{n}"] = rng.choice(["<nil>", "", "gone", "h0", *[f"h{n // 2}"] * 5])
    parents |= {f"deep{n}": f"deep{n - 1}" for n in range(70)}
    parents |= {
        "self": "self",
        "ring0": "ring1",
        "ring1": "ring0",
        "tail": "ring0",
        "H0": None,
    }
    rows = []
    for n, (hash, parent) in enumerate(parents.items()):
        ts = BUSY_WINDOW + n % 120 * MINUTE if n > 600 else _random_timestamp(rng)
        fields = {
            "text": rng.choice(TEXTS),
            "parent_hash": parent,
            "parent_url": rng.choice(URLS),
            "root_parent_url": rng.choice(URLS),
            "received_at": _random_arrival_time(rng, ts),
        }
        rows.append(cast(hash, ts, rng.choice(FIDS + BOTS * 8), **fields))
    return rows


def _generate_reactions(rng: random.Random, casts: list[dict]) -> list[dict]:
    rows = []
    for n in range(4_200):
        target = rng.choice(casts[:700]) if n < 500 else casts[0]
        ts = target["ts"] + rng.choice([-1, 0, 1, 24, 71, 72, 73, 74]) * HOUR
        ts += rng.choice([0, -1]) * MICROSECOND
        target_hash = rng.choice([None, "<nil>", "gone", *[target["hash"]] * 30])
        kind = rng.choice(["like", "recast"])
        fid = rng.choice(FIDS) if n < 300 else 1_000 + n
        rows.append(
            make_reaction(
                n, target_hash, ts, kind, fid, received_at=_random_arrival_time(rng, ts)
            )
        )
    return rows


def _embeddings(rng: random.Random, hashes: list[str]) -> list[tuple]:
    invalid_vectors = [
        None,
        [],
        [1.0],
        make_vector(),
        make_vector(1, None),
        make_vector(float("nan")),
        make_vector(1) + [1.0],
    ]
    edge_cases = [
        *invalid_vectors,
        make_vector(float("-inf")),
        make_vector(1, 1),
        make_vector(1, 1, 1, 1),
        make_vector(-2),
    ]

    def sample_embedding() -> list | None:
        random_vector = make_vector(*(rng.gauss(0, 1) for _ in range(5)))
        return rng.choice(edge_cases) if rng.random() < 0.2 else random_vector

    return [(hash, sample_embedding()) for hash in [*hashes[:-100], "stray"]]


def _model(rng: random.Random) -> list[dict]:
    centroids = {
        3: make_vector(0, 0, 1),
        2: make_vector(0, 2),
        1: make_vector(1),
        7: make_vector(1),
    }
    return [
        *(
            make_model_vector("category", code, centroid)
            for code, centroid in centroids.items()
        ),
        *(
            make_model_vector("topic", n, [rng.gauss(0, 1) for _ in range(16)])
            for n in range(9)
        ),
        *(make_model_vector("score", code, make_vector(0, 1), 0.5) for code in (5, 4)),
        make_model_vector("score", 6, make_vector(1, -1)),
    ]


def _generate_feature_rows(rng: random.Random, casts: list[dict]) -> list[dict]:
    rows = []
    for n, row in enumerate(rng.choices([*casts, cast(""), cast('a,"b"\n')], k=1_800)):
        fields = {
            "fid": rng.choice(["7", "8.0", "9.75", "-0.5"]),
            "lang": rng.choice([None, "", "en", "de", "NA", " es"]),
            "category": rng.choice(CELLS),
            "topic": rng.choice(CELLS),
        }
        if row["ts"] < START + 4 * HOUR and rng.random() < 0.3:
            fields[rng.choice(["fid", "category", "topic"])] = rng.choice(
                [None, *BAD_CELLS]
            )
        tag = _format_batch_tag(row["ts"] - rng.choice([0, 0, 1, 5]) * HOUR)
        rows.append(make_feature_row(n, row["hash"], tag, **fields))
    return rows


def _generate_feed_record(rng: random.Random, hashes: list[str]) -> object:
    def make_quoted_cast() -> dict:
        author = {"fid": rng.choice([None, 5, 6, 7]), "username": None}
        return {
            "hash": rng.choice([None, "q1", "q2"]),
            "text": "<nil>",
            "author": author,
        }

    urls = [
        "HTTPS://WWW.A.test:80/x",
        "http://www.www.a.test?q",
        "http://www.",
        "ftp://b",
        None,
    ]
    embeds = [
        [],
        [{"url": rng.choice(urls), "cast": 1}],
        [{"cast": make_quoted_cast()}, None],
        [{}],
    ]
    timestamp_suffix = rng.choice(["", "Z", ".5+02:00", ".123456-11:30"])
    row = record(
        rng.choice([None, "", "<nil>", *hashes[:25]]),
        likes=rng.choice([None, 0, 1, 2**33]),
        fid=rng.choice([None, *FIDS[:12]]),
        timestamp=rng.choice([None, f"2025-03-09T02:30:00{timestamp_suffix}"]),
        text=rng.choice(TEXTS),
        embeds=rng.choice(embeds),
    )
    address = rng.choice([None, None, {"country_code": None}, {"country_code": "DE"}])
    row["author"] |= {"profile": {"location": {"address": address}}}
    if rng.random() < 0.15:
        del row[rng.choice(list(row))]
    if rng.random() < 0.15:
        row[rng.choice(list(row))] = rng.choice(
            [None, 1.0, "2025-02-30T00:00:00", [], {}]
        )
    return row if rng.random() < 0.97 else rng.choice([None, "text", [row]])


def _generate_responses(rng: random.Random, hashes: list[str]) -> list[dict]:
    rows = []
    for n in rng.sample(range(1_000), 160):
        body = json.dumps(
            {"casts": [_generate_feed_record(rng, hashes) for _ in range(n % 17)]},
            indent=n % 2,
        )
        if rng.random() < 0.15:
            body = rng.choice([*BODIES, body[:-2], body + " x", body + body])
        provider = rng.choice(["native", "graph", "model"])
        rows.append(
            make_response(
                n,
                provider=provider,
                tag=_format_batch_tag(_random_timestamp(rng)),
                body=body,
            )
        )
    return rows


def _generate_trending_casts(rng: random.Random, hashes: list[str]) -> list[dict]:
    return [
        {
            "hash": hash,
            "fid": rng.choice([None, *FIDS[:9]]),
            "root_parent_url": rng.choice(URLS[:7]),
            "profile_country": rng.choice([None, "", "de", "DE", " de", "unknown"]),
            "follower_count": rng.choice([None, -3, 0, 5, 65_535, 65_536, 2**40]),
            "likes_count": rng.choice([None, 4, 500]),
        }
        for hash in [None, "older", *hashes[:15:3], *hashes[100:160]]
    ]


def _generate_actions(rng: random.Random) -> list[dict]:
    channels = [None, "unknown", *(id for id, _ in CHANNELS)]
    counts = [None, -500, 0, 0, 60, 99, 100, 2**31 - 1]
    categories = [None, -1, 1, 2, 9]
    return [
        make_action(n, *map(rng.choice, (channels, categories, counts)))
        for n in range(-5, 150)
    ]


def _generate_job_runs(rng: random.Random) -> list[tuple]:
    dates = [BUSY_WINDOW + 45 * MINUTE, *(_random_timestamp(rng) for _ in range(45))]
    return [
        (n, date, date + rng.choice([120, 165, 300]) * MINUTE, "scheduled", 1)
        for n, date in enumerate(dates)
    ]
