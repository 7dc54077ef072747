"""Small hand-built tables with the declared schemas; unset columns get defaults."""

from __future__ import annotations

import datetime as dt

from tessera.schemas import MEMBER_DIM, STORE_LINES, TEXT_LINES, TITLE_DIM, TPCH_LINES, VIEWING_FACT

T0 = dt.datetime(2026, 1, 5, 10, 0, 0)


def _frame(spark, schema, defaults, rows):
    names = schema.fieldNames()
    data = []
    for i, row in enumerate(rows):
        full = {**defaults(i), **row}
        data.append(tuple(full.get(n) for n in names))
    return spark.createDataFrame(data, schema)


def viewings(spark, rows):
    def defaults(i):
        return {
            "viewing_id": i + 1,
            "member_id": 1,
            "title_id": 1,
            "device_id": 1,
            "location_id": 1,
            "start_date_id": "20260105",
            "start_hour_id": "10",
            "seconds": 3600.0,
            "completed": 0,
            "viewing_cost": 0.1,
            "started_at": T0,
            "ingested_at": T0 + dt.timedelta(minutes=30),
        }

    return _frame(spark, VIEWING_FACT, defaults, rows)


def titles(spark, rows):
    def defaults(i):
        return {
            "title_id": i + 1,
            "title": f"Title {i + 1}",
            "content_type": "Film",
            "genre": "Drame",
            "secondary_genres": "NULL",
            "minutes": 100,
            "origin_country": "France",
            "language": "French",
            "added_on": dt.date(2020, 1, 1),
            "minimum_age": 12,
            "updated_at": dt.datetime(2025, 12, 1),
        }

    return _frame(spark, TITLE_DIM, defaults, rows)


def members(spark, rows):
    def defaults(i):
        return {
            "member_id": i + 1,
            "country": "France",
            "age": 30,
            "age_band": "25-34",
            "gender": "Femme",
            "joined_on": dt.date(2020, 1, 1),
            "tenure_months": 12,
            "plan": "Standard",
            "main_device": "TV",
            "status": "Actif",
            "updated_at": dt.datetime(2025, 12, 1),
        }

    return _frame(spark, MEMBER_DIM, defaults, rows)


def text_lines(spark, values, file="corpus_a.txt"):
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(values)], TEXT_LINES)


def store_lines(spark, lines, file="store_a.csv"):
    return spark.createDataFrame([(file, i + 1, v) for i, v in enumerate(lines)], STORE_LINES)


def tpch_lines(spark, rows):
    return spark.createDataFrame(rows, TPCH_LINES)


def store_record(row_id, order_id="US-1", date="1/5/26", customer_id="C-1", name="Ana Lis",
                 state="Nord", postal="57485", product="P-1", category="Home",
                 product_name="Lamp", sales="10.5", quantity="2", profit="1.25"):
    """One retail export line with the 21 fields in order."""
    fields = [str(row_id), order_id, date, "1/8/26", "First Class", customer_id, name, "Consumer",
              "Norland", "Town", state, postal, "South", product, category, "Sub", product_name,
              sales, quantity, "0", profit]
    return ",".join(fields)
