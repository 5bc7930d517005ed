"""Small input tables covering edge cases. All names, messages and malformed lines are synthetic."""

import json
import math
import random
from collections.abc import Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyway.sources.folder import SCHEMAS

T0 = 1_700_000_010
MAX_LONG = 2**63 - 1

_ARROW_TYPES = {
    "int": pa.int32(),
    "long": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (field, _ARROW_TYPES[type_name])
        for field, type_name in map(str.split, SCHEMAS[name].split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        pq.write_table(table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def append_file(data_dir: Path, name: str, rows: list[tuple]) -> None:
    """Append a Parquet part file to a table directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / ".draft"
    pq.write_table(table(name, rows), staging_path)
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def utc_datetime(epoch_seconds: float) -> datetime:
    return datetime.fromtimestamp(epoch_seconds, UTC)


def make_place_line(
    place_id: object, lat: object, lon: object, name: str = "Cafe", tail: str = ",x"
) -> str:
    return f"{place_id},{name}{',' * 11}{lon},{lat}{tail}"


def make_square_ring(west: float, south: float, side: float) -> list[list[float]]:
    east, north = west + side, south + side
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def make_feature(
    object_id: object,
    geometry_type: str | None,
    coordinates: list | None = None,
    **properties: object,
) -> dict:
    geometry = geometry_type and {"coordinates": coordinates, "type": geometry_type}
    return {
        "type": "Feature",
        "properties": {"objectid": object_id, **properties},
        "geometry": geometry,
    }


def make_trip(
    start: tuple,
    end: tuple,
    times: Sequence = (T0, T0 + 600),
    ids: Sequence = (1, 2, MAX_LONG),
) -> tuple:
    """Build a trip between two ``(name, lat, lon)`` stations. ``ids`` holds both station IDs and the bike ID."""
    return (
        600,
        *(time and utc_datetime(time) for time in times),
        ids[0],
        *start,
        ids[1],
        *end,
        ids[2],
        "member",
    )


def make_payload(
    username: object,
    timestamp: object,
    message_id: object = 1,
    channel_id: object = 7,
    **extra_fields,
) -> str:
    fields = {
        "username": username,
        "channel_id": channel_id,
        "message_id": message_id,
        "timestamp": timestamp,
    }
    return json.dumps({"text": "hello", **fields, **extra_fields})


def with_row_ids(rows: list) -> list[tuple]:
    """Prefix each row with a monotonically increasing, non-consecutive ID."""
    return [
        (3 * index + 2, *(row if isinstance(row, tuple) else (row,)))
        for index, row in enumerate(rows)
    ]


def file_lines(files: dict[str, list[str]]) -> list[tuple]:
    return with_row_ids(
        [(name, line) for name, lines in files.items() for line in lines]
    )


def _place_lines() -> list[tuple]:
    lines = [
        make_place_line("id", "lat", "lon", "name"),
        "",
        make_place_line("zz", 0.5, 0.51),
        make_place_line(9, 55.7513, 37.6185, '"Cafe ""A, B"""'),
        make_place_line(10, " 55.7519 ", "+3.76191e1", "Кофейня"),
        make_place_line(10, 55.75191, 37.61912, " padded "),
        make_place_line("", '"55.7527"', 37.6188, ""),
        make_place_line(11, 3.5, 3.51, 'say "hi"', tail=""),
        make_place_line(12, 8.5, 8.52, '"half" quoted\\', tail=",a,b,c"),
        make_place_line(13, 1, 1, '"never closed'),
        make_place_line(14, 10.0001, 179.9997),
        make_place_line(15, 10.0002, -179.9998),
        make_place_line(16, 89.9997, 10),
        make_place_line(17, 89.9996, -171),
        make_place_line(18, -55.7513, -142.3815),
        make_place_line(19, 124.2484, 217.6189),
        make_place_line(20, 1.5, 1.5),
        make_place_line(21, 2, 0),
        "22,short" + "," * 11 + "1",
        *(
            make_place_line(23, invalid_lat, 1)
            for invalid_lat in (
                "",
                "nan",
                "inf",
                "1e999",
                '"55,7"',
                "1d",
                "0x1p3",
                "1_0",
            )
        ),
        *(
            make_place_line(f"m{index % 13}", 0.5004, 0.5003, f"Stall {index % 4}")
            for index in range(16)
        ),
        *[make_place_line("m1", 0.5004, 0.5003)] * 12,
    ]
    return with_row_ids(lines)


def _zone_features() -> list[tuple]:
    features = [
        make_feature(
            1,
            "Polygon",
            [make_square_ring(0, 0, 4), make_square_ring(1, 1, 1)],
            zone="Ring",
            borough="West",
        ),
        make_feature(
            "2",
            "MultiPolygon",
            [[make_square_ring(3, 3, 2)[::-1]], [make_square_ring(8, 8, 1)]],
            zone='Две "части"',
        ),
        make_feature(
            2, "Polygon", [make_square_ring(8.25, 8.25, 2)], zone="Twin", borough=None
        ),
        make_feature(3, None, zone="No shape"),
        make_feature(4, "Point", [6, 6]),
        make_feature("4b", "Polygon", [make_square_ring(5, 5, 2)]),
        make_feature(4.5, "Polygon", [make_square_ring(5, 5, 2)]),
        make_feature(MAX_LONG, "Polygon", [make_square_ring(-60, -40, 30)]),
        make_feature(1, "Polygon", [make_square_ring(20, 20, 0.001)]),
    ]
    return with_row_ids([*map(json.dumps, features), '{"type": "Feat', "[1]"])


def _trips() -> list[tuple]:
    stations = [
        ("Hub", 0.5, 0.5),
        ("hub", 0.5, 0.5),
        ("Hub ", 0.501, 0.5),
        ('Überlapp "A", B', 3.5, 3.5),
        ("Twins", 8.5, 8.5),
        ("Hole", 1.5, 1.5),
        ("Border", 2.0, 0.0),
        ("Depot", 0.0, 0.0),
        ("Depot", -0.0, 0.0),
        ("Nowhere", 6.000000000000001, 6.0),
        ("Broken", math.nan, math.inf),
        ("Half", None, 1.0),
        (None, 0.25, 0.25),
        (None, None, None),
    ]
    rng = random.Random(1)
    times = [T0, T0 + 3600, T0 - 900_000, -0.5, None]
    ids = [1, 2, MAX_LONG, None]
    trips = [
        make_trip(
            *rng.choices(stations, k=2), rng.choices(times, k=2), rng.choices(ids, k=3)
        )
        for _ in range(90)
    ]
    one_way_trips = [
        make_trip(("Source", 4.5, 4.5), stations[0]),
        make_trip(stations[0], ("Sink", 0.7, 3.0)),
    ]
    return trips + [make_trip(stations[0], stations[0])] * 45 + one_way_trips


def _trip_lines() -> list[tuple]:
    valid_line = "60,2023-04-02 02:50:30.123,2023-09-24 02:50:00,1,Hub,0.5,0.5,2,Twins,8.5,8.5,7,member"
    header = "tripduration,starttime,stoptime,start id,start name,a,b,end id,end name,c,d,bikeid,usertype"
    return file_lines(
        {
            "april.csv": [
                header,
                valid_line,
                valid_line,
                "",
                "," * 12,
                valid_line + ",extra",
                valid_line.replace("0.5", " 5e-1 "),
            ],
            "may.csv": [
                ",".join(f'"{field}"' for field in header.split(",")),
                '"+60"," 2023-05-01 00:00:00 ","","","","0.25","0.25","3","A ""b"", c ","3.5","3.5","",""',
                valid_line.replace("8.5", "n/a", 1),
                valid_line.replace("04-02", "02-30"),
                valid_line.replace("60", "3000000000", 1),
                "60,2023-05-01",
            ],
            "june.csv": [header],
        }
    )


def _chat_events() -> list[tuple]:
    senders = [
        (1, "kit", "Kim"),
        (2, "", "Kim"),
        (3, None, "Kim"),
        (4, " ", None),
        (MAX_LONG, None, ""),
        (None, "x", None),
    ]
    texts = [None, "", 'two\nlines "quoted" \\ \N{LINE SEPARATOR} 🔥', "x" * 5000]
    rng = random.Random(2)
    events = []
    for message_id in range(80):
        channel_id = rng.choice([7, 7, 8, -MAX_LONG, 99])
        received_at = T0 + rng.randrange(900) + 0.75
        sent_at = received_at - rng.choice([0, 0, 1, 61, 700, -90])
        events.append(
            (
                channel_id,
                message_id,
                *rng.choice(senders),
                rng.choice(texts),
                utc_datetime(sent_at),
                utc_datetime(received_at),
            )
        )
    return with_row_ids(events + events[:10])


def _topic_records() -> list[tuple]:
    usernames = ["flood"] * 4 + [
        "Ann",
        "ann",
        "Ann ",
        "",
        "é",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH TILDE}",
        "🔥",
    ]
    lags = [0, 0, 1, 59, 60, 61, 599, 600, 601, 5000, -1, -120]
    rng = random.Random(3)
    elapsed_seconds = [
        rng.choice([rng.randrange(200), 2000 + rng.randrange(400), 2400])
        for _ in range(150)
    ] + [0, 30, 30]
    records = []
    for received_at in (T0 + elapsed for elapsed in elapsed_seconds):
        ids = rng.randrange(40), rng.choice([7, 8, None, "7"])
        message = make_payload(
            rng.choice(usernames), received_at - rng.choice(lags), *ids
        )
        records.append((utc_datetime(received_at + rng.choice([0, 0.999])), message))
    valid_json = make_payload("Bo", T0 + 50)
    edge_case_payloads = [
        make_payload("Far ahead", 4_000_000_000_000, MAX_LONG, -MAX_LONG, text=5),
        make_payload("Long ago", -5, extra={"username": "nested"}),
        ' { "timestamp" : 1700000060 , "message_id":0,"username":"é\\t\\"" } ',
        *(
            None,
            "",
            "null",
            "12",
            '"text"',
            f"[{valid_json}]",
            valid_json[:-9],
            valid_json + " tail",
            valid_json + valid_json,
            f"{valid_json},{valid_json}",
        ),
        valid_json.replace('"', "'"),
        valid_json.replace("username", "Username"),
        *(
            "{}",
            make_payload(None, "soon"),
            make_payload("Bo", None),
            make_payload(5, T0),
            make_payload(["Bo"], T0),
        ),
        *(
            make_payload("Bo", invalid_ts)
            for invalid_ts in (str(T0), T0 + 0.5, float(T0), True, 2**63, {"at": T0})
        ),
    ]
    return with_row_ids(
        records + [(utc_datetime(T0 + 50), payload) for payload in edge_case_payloads]
    )


def _movies() -> list[tuple]:
    genres = [
        "Thriller|Sci-Fi",
        "Adventure|Thriller|Thriller",
        "Sci-Fi||Adventure",
        "thriller| Sci-Fi",
        "",
        None,
    ]
    genres += ["(no genres listed)", "(no genres listed)|Thriller|"]
    titles = ["Twin (1999)", None, 'Élan, "The" (2001)']
    return [
        (movie_id, titles[movie_id % 3], genres[movie_id % 8])
        for movie_id in [*range(-1, 30), MAX_LONG]
    ]


def _ratings() -> list[tuple]:
    rng = random.Random(4)
    user_ids = [*range(-2, 62), MAX_LONG, -MAX_LONG]
    movie_ids = [0, 0, 0, 0, 0, 0, *range(-1, 22), MAX_LONG, 777]
    rating_values = [half_stars / 2 for half_stars in range(1, 11)]
    ratings = [
        (
            rng.choice(user_ids),
            rng.choice(movie_ids),
            rng.choice(rating_values),
            rng.randrange(5),
        )
        for _ in range(600)
    ]
    duplicates = ratings[:20] + [(3, 1, 4.0, 2)] * 70
    null_ratings = [(user_id, 24, None, 1) for user_id in range(12)]
    cold_start_ratings = [
        (1000 + index, 1 if index % 2 else 2000 + index, 3.0, 1) for index in range(12)
    ]
    upsert_targets = [(500, 2, 2.0, 10), (500, 3, 2.0, 10)]
    return ratings + duplicates + null_ratings + cold_start_ratings + upsert_targets


def _movie_lines() -> list[tuple]:
    header = "movieId,title,genres"
    return file_lines(
        {
            "b.csv": [
                header,
                "1,First,Drama",
                '100,"New, ""one""",',
                ",No id,Drama",
                "5,A, B,Drama",
                "",
            ],
            "a.csv": [
                header,
                ' 1 ,"",Comedy',
                f"{MAX_LONG}, Él ,",
                f"{MAX_LONG + 1},Too big,",
                "1.0,Not whole,",
            ],
        }
    )


def _rating_lines() -> list[tuple]:
    header = "userId,movieId,rating,timestamp"
    return file_lines(
        {
            "jan.csv": [
                header,
                "500,2,1.0,10",
                "500,3,5,9",
                '"3"," 1 ",4.50,3',
                "guest,1,3,3",
            ],
            "feb.csv": [
                header,
                "500,2,.5,10",
                "9000,1,,1",
                "1,1,3.3,1",
                "1,1,0,1",
                "1,1,3",
                "",
            ],
            "mar.csv": [header, "9001,1,3,1", "9001,1,3,1"],
        }
    )


ROWS = {
    "place_lines": _place_lines(),
    "zone_features": _zone_features(),
    "trips": _trips(),
    "fleet_trips": _trips(),
    "trip_lines": _trip_lines(),
    "subscribed_channels": [(7, "News"), (8, "News"), (-MAX_LONG, None), (5, "Silent")],
    "chat_events": _chat_events(),
    "topic_records": _topic_records(),
    "movies": _movies(),
    "ratings": _ratings(),
    "movie_lines": _movie_lines(),
    "rating_lines": _rating_lines(),
}
