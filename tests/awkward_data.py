"""Generate a small edge-case dataset. All names, phone numbers and malformed text are synthetic."""

from __future__ import annotations

import json
import random
from pathlib import Path

from tests.support import (
    timestamp_at_hour,
    metres_to_lat_degrees,
    page,
    response,
    write_tables,
)

NAN = float("nan")

CENTRES = [
    (40.75, -73.98),
    (0, 0),
    (90, 0),
    (-90, 45),
    (12.5, 180),
    (-33, -180),
    (51.5, 0),
]
BAD_POINTS = [
    (None, None),
    (NAN, NAN),
    (None, 3.0),
    (NAN, 500.0),
    (91.0, 0.0),
    (0.0, -180.5),
]
WORDS = "alder birch cedar maple cafe coffee bank grill café кафе the 7".split()
EDGE_CASE_NAMES = [
    None,
    "",
    " \t",
    "LLC",
    "ab",
    "Кафе 7",
    "Alder\tBirch Inc.",
    "a b " * 90,
    'Q "x"\n🌟',
]
CATEGORIES = [
    None,
    "",
    "nan",
    ", Cafe",
    " Coffee Shop\xa0, Food",
    "ATM",
    "Bar",
    "Seafood",
    "Gym",
]
AMENITIES = [
    None,
    "",
    "cafe",
    "bank",
    "pub",
    "restaurant",
    "pharmacy",
    "parking",
    "gym",
]
FEED_ADDRESSES = [None, "", " ", "Rear\n1 Elm St, Ash 123", "2 Oak St"]
MAP_ADDRESSES = [None, "", "1  ELM street,Ash"]
PHONES = [
    None,
    "",
    "n/a",
    "555-0100",
    "(555) 0100",
    "555 0101",
    "٥٥٥ ٠١٠٢",
    "+1 555 0103 x2",
]
WEBSITES = [
    None,
    "",
    "///",
    "https://",
    " HTTP://WWW.A.example// ",
    "a.example",
    "b.example/x?y",
]
BAD_TAGS = [
    None,
    "",
    "null",
    '{"phone": "555',
    '[{"phone": "1"}]',
    '{"phone": 5550100}',
    "{} x",
]
LABEL_LISTS = [
    None,
    "[]",
    "['Cafe']",
    '[["Bar", "Kid\'s"], []]',
    r"['a\'b', 'c\\']",
    "[['Cut",
    "x",
]
NUMBER_CELLS = [None, "unknown", "1,5", "NaN", "1d", " 4.075e+1 ", "+.5"]


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def make_point() -> tuple:
        draw, (lat, lon) = rng.random(), choice(CENTRES)
        if draw < 0.06:
            return choice(BAD_POINTS)
        if draw < 0.12:
            return rng.uniform(-90, 90), rng.uniform(-180, 180)
        if draw < 0.45:
            return choice([CENTRES[0], CENTRES[0], (lat, lon)])
        if abs(lat) == 90:
            return lat * (
                1 - metres_to_lat_degrees(rng.uniform(0, 70)) / 90
            ), rng.uniform(-180, 180)
        lon = (lon + metres_to_lat_degrees(rng.uniform(-70, 70)) + 180) % 360 - 180
        return lat + metres_to_lat_degrees(rng.uniform(-70, 70)), lon

    def make_name() -> str | None:
        if rng.random() < 0.2:
            return choice(EDGE_CASE_NAMES)
        if rng.random() < 0.4:
            return "Maple Bank"
        return " ".join(rng.sample(WORDS, choice([1, 2, 3]))).title() + choice(
            ["", "", " Ltd", "s"]
        )

    def make_fsq_row(i: int) -> dict:
        lat, lng = make_point()
        column_values = {"categories": CATEGORIES, "website": WEBSITES, "phone": PHONES}
        row = {"id": str(i) if i < 5 else f"f{i}", "lat": lat, "lng": lng}
        row |= {"name": make_name(), "formatted_address": choice(FEED_ADDRESSES)}
        return row | {
            column: choice(values) for column, values in column_values.items()
        }

    def make_osm_row(i: int) -> dict:
        lat, lon = make_point()
        row = {"id": i // 2, "type": ("node", "way")[i % 2], "lat": lat, "lon": lon}
        row |= {
            "name": make_name(),
            "amenity": choice(AMENITIES),
            "address": choice(MAP_ADDRESSES),
        }
        tags = {
            "name": row["name"],
            "amenity": row["amenity"],
            "addr:full": row["address"],
        }
        tags |= {"phone": choice(PHONES), "website": choice(WEBSITES)}
        return row | {"tags": json.dumps(tags)}

    def make_fsq_entry() -> dict:
        row = make_fsq_row(rng.randrange(200))
        lat = choice([row["lat"]] * 9 + ["40.75"]) if row["lat"] == row["lat"] else None
        geocode = {
            "latitude": lat,
            "longitude": row["lng"] if row["lng"] == row["lng"] else None,
        }
        return {
            "fsq_id": choice([row["id"]] * 9 + [None, 7]),
            "name": row["name"],
            "geocodes": choice([{"main": geocode}] * 9 + [None, [], "x"]),
            "location": choice(
                [{"formatted_address": row["formatted_address"]}, {}, 3]
            ),
            "categories": choice(
                [[{"name": "Cafe"}, {}, {"name": 1}], [], None, [{"name": "Bar"}]]
            ),
            "tel": choice([row["phone"], 5550100]),
            "website": row["website"],
        }

    def make_osm_element() -> dict:
        row = make_osm_row(rng.randrange(420))
        coords = {axis: row[axis] for axis in ("lat", "lon") if row[axis] == row[axis]}
        tags = json.loads(row["tags"]) | choice(
            [{}] * 5 + [{"disused:amenity": "cafe"}]
        )
        ids = {
            "id": choice([row["id"]] * 9 + [None, "7"]),
            "type": choice([row["type"]] * 9 + [None]),
        }
        position = choice([coords, {"center": coords}, {"lat": 0.0, "center": coords}])
        return ids | position | choice([{"tags": tags}] * 8 + [{}, {"tags": []}])

    def make_landed_record(make_record, make_item, record_id: int) -> dict:
        items = [make_item() for _ in range(choice([0, 2, 5, 30]))]
        record = make_record(
            record_id, rng.randrange(6), *items, run_id=rng.randrange(4)
        )
        faults = [
            {"http_status": 500},
            {"http_status": None},
            {"body": record["body"][:-3]},
        ]
        return record | choice([{}] * 14 + faults)

    def make_export_row(row: dict) -> dict:
        fields = {
            "fsq_id": choice([row["id"]] * 9 + [None]),
            "name": row["name"],
            "tel": row["phone"],
        }
        fields |= {"address": row["formatted_address"], "website": row["website"]}
        fields |= {"latitude": choice([str(row["lat"])] * 9 + NUMBER_CELLS)}
        labels = choice([row["categories"]] * 5 + LABEL_LISTS)
        return fields | {"longitude": str(row["lng"]), "fsq_category_labels": labels}

    def make_match_label(label_id: int) -> dict:
        ids = {"label_id": label_id, "fsq_id": choice(fsq[:40])["id"]}
        osm_row = choice(osm[:30])
        ids |= {
            "osm_type": osm_row["type"],
            "osm_id": choice([osm_row["id"]] * 9 + [-1]),
        }
        return ids | {
            "is_match": choice([True, False, None]),
            "labeled_at": timestamp_at_hour(choice([1, 2])),
        }

    def make_other_place(record_id: int) -> dict:
        record = {
            "record_id": record_id,
            "source_name": choice(["permits", "a/b=c", "", "07"]),
        }
        return record | {"name": make_name(), **dict(zip(("lat", "lon"), make_point()))}

    bboxes = [
        "-180,-90,180,90",
        "-73.98,40.75,-73.98,40.75",
        " -1e0, -1 ,+1,.5",
        "-999,89,999,99",
    ]
    bboxes += [
        None,
        "1,2,3",
        "1,2,3,4,",
        "3,2,1,4",
        "a,b,c,d",
        "5,5,6,6",
        "-74,40,-73,41",
    ]
    thresholds = [None, 5.0, 100.0, 30_000_000.0, 0.0, -1.0, NAN, float("inf")]
    poi_ids = [
        None,
        "",
        "f20",
        "F20",
        " f20",
        "3",
        " +3 ",
        "003",
        "3.0",
        "9" * 30,
        "17",
        "f44",
    ]

    fsq = [make_fsq_row(i) for i in range(180)]
    osm = [make_osm_row(i) for i in rng.sample(range(400), 200)]
    for row, tags in zip(osm[-14:], BAD_TAGS * 2):
        row["tags"] = tags
    for i, (fsq_row, osm_row) in enumerate(zip(fsq[100:160], osm[100:160])):
        fsq_row["phone"] = f"555 02{i:02}"
        osm_row["tags"] = json.dumps(
            json.loads(osm_row["tags"]) | {"phone": fsq_row["phone"]}
        )
    fsq += [choice(fsq[:40]) | {"id": f"again{i}"} for i in range(30)]
    osm += [choice(osm[:40]) | {"id": 1000 + i} for i in range(30)]
    pages = [
        make_landed_record(page, make_fsq_entry, i) | {"page_no": rng.randrange(5)}
        for i in range(24)
    ]
    for record in pages[::2] + pages[1::4]:
        record["body"] = record["body"].replace(
            '"next_cursor": null', '"next_cursor": "more"'
        )
    vectors = [
        {"token": word, "vec": [rng.gauss(0, 1) for _ in range(384)]} for word in WORDS
    ]
    vectors[0]["vec"], vectors[1]["vec"][5] = [1.0, 2.0], NAN
    keywords = ["COFFEE SHOP", "", None, "a", "ank", " shop", "pharmacy", "ank", "."]
    return write_tables(
        data_dir,
        fsq_raw=fsq + rng.choices(fsq, k=15),
        osm_raw=osm + rng.choices(osm, k=15),
        fsq_pages=pages,
        osm_responses=[
            make_landed_record(response, make_osm_element, i) for i in range(20)
        ],
        fsq_export=[
            make_export_row(choice(fsq + [make_fsq_row(999)] * 5)) for _ in range(80)
        ],
        other_places=[make_other_place(i) for i in range(50)],
        match_labels=[make_match_label(i) for i in range(300)],
        area_requests=[
            {
                "request_id": i,
                "bbox": bbox,
                "search_term": choice([None, "", "BANK", "é", "."]),
            }
            | {"distance_threshold": choice(thresholds + [None] * 3)}
            for i, bbox in enumerate(bboxes * 4)
        ],
        lookup_requests=[
            {
                "lookup_id": i,
                "requested_at": timestamp_at_hour(i / 7),
                "poi_id": choice(poi_ids),
            }
            for i in range(90)
        ],
        token_vectors=vectors,
        category_rules=[
            {"rule_rank": (7 * i) % 9, "keyword": keyword, "category": f"group {i}"}
            for i, keyword in enumerate(keywords)
        ],
    )
