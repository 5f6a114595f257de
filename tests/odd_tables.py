"""Small tables full of awkward listings. All places, titles and prices are made up for tests."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from avaluo import schema

PROPERTY_TYPES = [
    *["Casa"] * 8,
    *["Apartamento"] * 3,
    *["Terreno"] * 2,
    "Lote",
    "Garage",
    "casa",
    "",
    None,
]
# The last two sort one way by code point and the other way by UTF-16 unit.
CITIES = [
    *["Alba"] * 5,
    "alba",
    "Alba ",
    "Ñu",
    "Zeta",
    "a.b=c",
    "",
    None,
    "\uff21",
    "\U0001f3e0",
]
STATES = ["Norte", "Norte", "Sur", "sur", "Éste", None]
WORDS = (
    ["venta"] * 8
    + ["recámaras"] * 6
    + ["preventa", "casa", "Casa", "en", "más", "3", "m²"]
)
WORDS += ["baño", "jardi\u0301n", "ÁTICO", "a_b", "½", "\U0001f3e0", "terreno,"]
STOP_WORDS = ["en", "con", "y", "más"]


def listing(key: int, **changes) -> dict:
    """An ordinary house, with some columns changed."""
    return {
        **dict.fromkeys(schema.LISTING_SCHEMA.names),
        **dict.fromkeys(schema.FLAG_COLUMNS, 0),
        **{
            "id": key,
            "tipodepropiedad": "Casa",
            "ciudad": "Alba",
            "provincia": "Norte",
        },
        **{
            "antiguedad": 5.0,
            "habitaciones": 3.0,
            "garages": 1.0,
            "banos": 2.0,
            "idzona": 7,
        },
        **{"metroscubiertos": 100.0, "metrostotales": 120.0, "precio": 1_200_000.0},
        **{"fecha": datetime(2016, 6, 1), **changes},
    }


def write_table(path: Path, rows: list[dict], declared) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(declared)), path)


def csv_line(fields) -> str:
    line = io.StringIO()
    csv.writer(line).writerow(fields)
    return line.getvalue().removesuffix("\r\n")


def make_random_listing(rng: random.Random, key: int) -> dict:
    def sometimes(value, share=0.2):
        gap = rng.choice([None, None, None, math.nan, math.inf, -math.inf])
        return gap if rng.random() < share else float(value)

    kind = rng.choice(PROPERTY_TYPES)
    area = rng.uniform(30, 400)
    unbuilt = 0.8 if kind in ("Terreno", "Lote") else 0.15
    return listing(
        key,
        titulo=rng.choice(
            [None, "", *[" ".join(rng.choices(WORDS, k=rng.randint(1, 14)))] * 10]
        ),
        descripcion=rng.choice(
            [None, 'dice "hola",\r\nadiós \\', " x" * rng.randint(20, 50)]
        ),
        direccion=rng.choice([None, " ", "s/n", f"Calle {rng.randint(1, 300)}"]),
        tipodepropiedad=kind,
        ciudad=rng.choice(CITIES),
        provincia=rng.choice(STATES),
        antiguedad=sometimes(
            rng.choice([0, -0.0, 5, 10, 20, 20.9, 40, 61, rng.randint(0, 70)])
        ),
        habitaciones=sometimes(rng.randint(1, 4), unbuilt),
        garages=sometimes(rng.choice([0, 1, 2, 1.5])),
        banos=sometimes(rng.randint(1, 3), unbuilt),
        metroscubiertos=sometimes(rng.choice([0, *[round(area)] * 20, area]), unbuilt),
        metrostotales=sometimes(
            rng.choice([0, -3, *[round(area * rng.uniform(0.8, 2))] * 30])
        ),
        idzona=rng.choice([None, 7, 7, rng.randint(1, 40), rng.randint(1, 9000)]),
        lat=sometimes(19.4, 0.5),
        lng=None,
        # The first time falls in an hour that Mexico City's clocks skipped.
        fecha=datetime(2016, 4, 3, 2, 30)
        - timedelta(days=rng.choice([0, rng.randint(0, 1500)])),
        piscina=int(rng.random() < 0.2),
        escuelascercanas=rng.randint(0, 1),
        precio=round(area * rng.uniform(8, 14))
        * rng.choice([*[1000.0] * 40, 30.0, 20_000.0]),
    )


def make_random_feed(rng: random.Random, count: int) -> list[dict]:
    """Events out of order, some twice, many tied in time, and a third of them for one listing."""
    events = []
    for number in range(count):
        event = make_random_listing(
            rng, rng.choice([1, rng.randint(2, 40), rng.randint(5000, 5040)])
        )
        event["precio"] = rng.choice(
            [*[event["precio"]] * 9, None, 0.0, -5.0, math.nan, math.inf]
        )
        event["ciudad"] = rng.choice([event["ciudad"], event["ciudad"], "Nueva"])
        sent_at = datetime(2016, 11, 1) + timedelta(days=10 * rng.randint(0, 9))
        events.append({"event_id": 2**40 + number, "sent_at": sent_at, **event})
    events += rng.choices(events, k=count // 4)
    rng.shuffle(events)
    return events


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(11)
    train = [make_random_listing(rng, key) for key in range(1, 641)]
    train += [listing(2**33 + key, titulo="venta") for key in range(300)]
    train += [
        listing(-1, tipodepropiedad="Huerta", ciudad="Sola"),
        listing(-2, tipodepropiedad="Rancho", metroscubiertos=None, metrostotales=None),
    ]
    test = [make_random_listing(rng, key) for key in range(600, 760)]
    test += [listing(9000 + key) for key in range(40)]
    test += [listing(-1, tipodepropiedad="Castillo", ciudad="Nueva", provincia="Otra")]
    test += [listing(-2, tipodepropiedad="Huerta", metrostotales=1e6)]

    prices = {row["id"]: row["precio"] for row in train}
    estimates = [
        {
            "id": key,
            "model": model,
            "target": prices.get(key, 1e6) * rng.uniform(0.5, 1.5),
        }
        for key in [*range(560, 660), *[3] * 50]
        for model in rng.sample(["linear", "forest", "boosting", "Forest"], 3)
    ]
    for odd_target in [None, math.nan, math.inf, 0.0, -1.0, -7.0] * 4:
        rng.choice(estimates)["target"] = odd_target
    estimates += rng.choices(estimates, k=60)
    estimates.append({"id": 1, "model": "once", "target": 5.0})
    estimates.append({"id": 0, "model": "lost", "target": 5.0})

    exported = [
        schema.LISTING_SCHEMA.names,
        *([row[n] for n in schema.LISTING_SCHEMA.names] for row in train),
    ]
    records = [
        {"record_id": number, "file_name": "train_0.csv", "csv_text": csv_line(fields)}
        for number, fields in enumerate(exported)
    ]

    write_table(folder / "listings_train.parquet", train, schema.LISTING_SCHEMA)
    write_table(folder / "listings_test.parquet", test, schema.UNPRICED_LISTING_SCHEMA)
    write_table(
        folder / "listing_feed.parquet",
        make_random_feed(rng, 200),
        schema.FEED_EVENT_SCHEMA,
    )
    write_table(folder / "listing_csv.parquet", records, schema.CSV_RECORD_SCHEMA)
    write_table(folder / "price_estimates.parquet", estimates, schema.ESTIMATE_SCHEMA)
    write_table(
        folder / "stop_words.parquet",
        [{"word": w} for w in STOP_WORDS],
        schema.STOP_WORD_SCHEMA,
    )
