"""Small test tables. All values are synthetic, and corrupt values are intentional."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from voltmere.operators.cleaning import clean_samples
from voltmere.schema import SAMPLE_TYPES

NAN, INF = float("nan"), float("inf")
# DST starts on this date in the test session's time zone (New York): 02:00 jumps to 03:00.
BASE_DATE = datetime(2024, 3, 10)

_RAW_SAMPLE_TYPES = {**SAMPLE_TYPES, "source_file": "string"}
_DEVICE_TYPES = {
    "id": "bigint",
    **dict.fromkeys(
        ["brand", "manufacturer", "model", "os_version", "kernel_version"], "string"
    ),
    "is_root": "boolean",
    "created_at": "timestamp_ntz",
}
_TEXT_COLUMNS = (
    "timestamp device_id battery_state charger battery_level cpu_usage memory_free memory_used "
    "network_type"
).split()
TABLE_SCHEMAS = {
    "samples_raw": _RAW_SAMPLE_TYPES,
    "sample_updates": {**_RAW_SAMPLE_TYPES, "delivered_at": "timestamp_ntz"},
    "devices": _DEVICE_TYPES,
    "device_updates": {**_DEVICE_TYPES, "delivered_at": "timestamp_ntz"},
    "samples_text": {"id": "bigint", **dict.fromkeys(_TEXT_COLUMNS, "string")},
    "lake_objects": {
        "object_name": "string",
        "size_bytes": "bigint",
        "stored_at": "timestamp_ntz",
    },
    "dashboard_filters": {
        "filter_id": "bigint",
        "start_date": "date",
        "end_date": "date",
    },
    "battery_history": SAMPLE_TYPES,
    "device_withdrawals": {"device_id": "bigint", "requested_at": "timestamp_ntz"},
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
}
_POINTS_PER_STEP = {"ac": 20, "wireless": 12, "usb": 6}

EDGE_CASE_TEXTS = ["", " ", " lte", 'a, "b"', "back\\slash", "two\nlines", "cr\r\nlf"]
EDGE_CASE_TEXTS += ["\\N", "null", "é岚", "lone\rreturn", '""', "\\"]


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    """Return a timestamp offset from midnight on ``BASE_DATE``."""
    return BASE_DATE + timedelta(days=days, seconds=seconds)


def sample(sample_id: int, **overrides) -> dict:
    """Build a raw sample from defaults (device 1, discharging at 50%) and ``overrides``."""
    defaults = {
        "device_id": 1,
        "timestamp": BASE_DATE,
        "battery_state": "Discharging",
        "charger": "unplugged",
        "battery_level": 50.0,
        "source_file": "part-0000.parquet",
    }
    return {"id": sample_id, **defaults, **overrides}


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns default to null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in TABLE_SCHEMAS[table_name].items()
    )
    return spark.createDataFrame(make_arrow_table(table_name, rows), schema)


def make_fact_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    """Build a fact table by cleaning raw samples."""
    return clean_samples(make_df(spark, "samples_raw", rows))


def write_file(path: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Write rows of the named table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every table to ``folder`` and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        write_file(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def generate_edge_case_tables(
    seed: int = 0, num_samples: int = 1500
) -> dict[str, list[dict]]:
    """Generate tables with many nulls, duplicates, ties, boundary values and outliers."""
    rng = random.Random(seed)
    raw_samples = _generate_edge_case_samples(rng, num_samples)
    updates = []
    for batch in range(3):
        resent_rows = [
            {**row, **_generate_correction(rng)}
            for row in rng.sample(raw_samples[:80], 30)
        ]
        templates = rng.sample(raw_samples, 20 + 10 * batch)
        new_rows = [{**row, "id": 10**6 + i} for i, row in enumerate(templates)]
        batch_metadata = {
            "delivered_at": timestamp_at(7200, 9 + batch),
            "source_file": f"new-{batch}.parquet",
        }
        updates += [{**row, **batch_metadata} for row in resent_rows + new_rows]
    dates = [
        None,
        date(1970, 1, 1),
        date(2024, 2, 29),
        date(2024, 3, 10),
        date(2037, 1, 1),
    ]
    date_ranges = [(start, end) for start in dates for end in dates]
    nonmatching_names = ["samples/PART-2.parquet", "old/samples/part-3.parquet", "é"]
    object_names = ["samples/part-1.parquet", *nonmatching_names]
    withdrawals = [
        (2, timestamp_at(86399, 21)),
        (3, timestamp_at(0, 22)),
        (4, None),
        (None, timestamp_at()),
        (99, timestamp_at()),
    ]
    return {
        "samples_raw": _add_duplicates(rng, raw_samples),
        "sample_updates": _add_duplicates(rng, updates),
        "devices": _add_duplicates(
            rng, [_generate_edge_case_device(rng) for _ in range(25)]
        ),
        "device_updates": [
            {
                **_generate_edge_case_device(rng),
                "id": rng.randrange(8, 22),
                "delivered_at": timestamp_at(0, i % 2),
            }
            for i in range(20)
        ],
        "samples_text": _add_duplicates(
            rng, [_generate_edge_case_text_sample(rng, i) for i in range(200)]
        ),
        "lake_objects": [
            {
                "object_name": name,
                "size_bytes": i,
                "stored_at": timestamp_at(86399, 10 + i**3),
            }
            for i, name in enumerate(object_names)
        ],
        "dashboard_filters": [
            {"filter_id": i, "start_date": start, "end_date": end}
            for i, (start, end) in enumerate(date_ranges)
        ],
        "battery_history": _add_duplicates(
            rng, _generate_edge_case_history(rng, raw_samples)
        ),
        "device_withdrawals": [
            {"device_id": device_id, "requested_at": requested_at}
            for device_id, requested_at in [*withdrawals, *withdrawals[:1]]
        ],
    }


def generate_realistic_tables(
    num_devices: int = 40, seed: int = 0
) -> dict[str, list[dict]]:
    """Simulate simple phone charge and discharge cycles for eight days around 1 March.

    Device 0 has a high temperature, device 1 a low voltage and device 2 a high drain rate.
    """
    rng, samples = random.Random(seed), []
    for device_id in range(num_devices):
        level, charger = rng.uniform(30, 100), "unplugged"
        drain_factor = (1.5 if device_id % 2 else 1.0) * (
            2.5 if device_id == 2 else 1.0
        )
        for step in range(8 * 72):
            screen_on = rng.random() < 0.3
            usage = rng.uniform(0, 60)
            if charger == "unplugged" and level < rng.uniform(0, 16):
                charger = rng.choice(list(_POINTS_PER_STEP))
            elif level == 100 and rng.random() < 0.5:
                charger = "unplugged"
            charge_rate = _POINTS_PER_STEP.get(charger, 0)
            readings = {
                "timestamp": timestamp_at(1200 * step, -14),
                "battery_state": "Charging" if charge_rate else "Discharging",
                "battery_level": float(int(level)),
                "voltage": rng.gauss(
                    3400 + 8 * level + 8 * charge_rate - 150 * (device_id == 1), 10
                ),
                "temperature": rng.gauss(25 + usage / 10 + 9 * (device_id == 0), 1),
            }
            state = {"charger": charger, "screen_on": screen_on, "usage": usage}
            samples.append(
                sample(len(samples), device_id=device_id, **state, **readings)
            )
            drain_rate = drain_factor * (0.3 + 3 * screen_on + usage / 60)
            level = min(100, max(0, level + (charge_rate or -drain_rate)))
    devices = [
        {"id": n, "brand": "Acme", "model": f"Model {n % 2}"}
        for n in range(num_devices)
    ]
    return {"samples_raw": samples, "devices": devices}


def _generate_edge_case_samples(rng: random.Random, num_samples: int) -> list[dict]:
    values_by_type = {
        "bigint": [None, -1, 0, 1, 100, 4000, 2**62],
        "double": [None, NAN, INF, -1.0, -0.0, 0.0, 12.5, 31.0, 100.0, 101.0],
        "boolean": [None, True, False],
        "string": [None, *EDGE_CASE_TEXTS, "x" * 3000],
    }
    edge_case_states = [None, "", "discharging", "Full ", "岚" * 3000]
    values_by_column = {
        **{
            name: values_by_type.get(dtype, [None])
            for name, dtype in SAMPLE_TYPES.items()
        },
        "voltage": [None, NAN, 0.0, 3.9, 3700.0, 4100.0],
        "temperature": [None, NAN, -273.0, 350.0, *(25 + i / 4 for i in range(60))],
        "usage": [None, NAN, -1.0, -0.0, 0.0, 12.5, 12.51, 100.0, 101.0],
        "memory_user": [None, NAN, 512.1],
        "battery_level": [
            None,
            NAN,
            -1.0,
            0.0,
            15.0,
            15.5,
            100.0,
            100.0,
            255.0,
            *range(5, 100, 7),
        ],
        "battery_state": [
            *edge_case_states,
            "Full",
            *["Charging"] * 4,
            *["Discharging"] * 8,
        ],
        "up_time": [None, -1, 0, 60, 5000, 86400, 86401, 200000],
        "network_type": [None, "", "WiFi", "wifi", "Mobile"],
        "timezone": [
            None,
            "",
            "UTC",
            "europe/lisbon",
            "Europe/Nowhere",
            *["America/New_York"] * 4,
        ],
        "country_code": [None, "", " ", "pt", "PT", "us "],
        "source_file": [f"part-{n}.parquet" for n in range(12)] + ["Z-0.parquet"],
    }
    chargers = [None, "", "AC", "ac", "ac", "usb", "wireless", *["unplugged"] * 7]
    gap_seconds = [
        0,
        1e-6,
        1,
        60,
        300,
        450.25,
        899.999999,
        900,
        1800,
        3600,
        3600.000001,
        6 * 3600,
    ]
    start_times = [
        timestamp_at(-7200),
        timestamp_at(0, -12),
        timestamp_at(0, -39),
        datetime(2030, 12, 31, 20),
    ]
    outlier_times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        datetime(1970, 1, 1),
        datetime(2037, 1, 1),
    ]
    time_by_device = {
        device_id: rng.choice(start_times) for device_id in [None, *range(12)]
    } | {0: timestamp_at(0, -14)}
    charger_by_device, rows = {}, []
    for sample_id in rng.sample(range(-num_samples, 5 * num_samples), num_samples):
        device_id = 0 if rng.random() < 1 / 3 else rng.choice(list(time_by_device))
        time_by_device[device_id] += timedelta(seconds=rng.choice(gap_seconds))
        if device_id not in charger_by_device or rng.random() < 0.25:
            charger_by_device[device_id] = rng.choice(chargers)
        timestamp = (
            rng.choice(outlier_times)
            if rng.random() < 0.05
            else time_by_device[device_id]
        )
        row = {name: rng.choice(values) for name, values in values_by_column.items()}
        row |= {
            "device_id": device_id,
            "timestamp": timestamp,
            "charger": charger_by_device[device_id],
        }
        is_resent = rows and rng.random() < 0.05
        rows.append({**(rng.choice(rows) if is_resent else row), "id": sample_id})
    return rows


def _generate_edge_case_history(
    rng: random.Random, raw_samples: list[dict]
) -> list[dict]:
    """Backdate samples to span more than a year and mark a few batteries as dead."""
    return [
        row
        | {
            "timestamp": row["timestamp"]
            and row["timestamp"] - timedelta(i // 300 * 100)
        }
        | {"health": rng.choice(["Dead", "dead", None, *["Good"] * 150])}
        for i, row in enumerate(raw_samples)
    ]


def _generate_correction(rng: random.Random) -> dict:
    key_changes = [
        {"timestamp": timestamp_at(0, -200)},
        {"timestamp": None},
        {"device_id": None},
    ]
    return rng.choice(
        [{}, {}, {"battery_level": 33.0}, {"charger": None}, *key_changes]
    )


def _generate_edge_case_device(rng: random.Random) -> dict:
    return {
        "id": rng.choice([0, *range(2, 15)]),
        "brand": rng.choice([None, "", " ", "Acme", "acme", " Acme", "Açme", "Açme"]),
        "manufacturer": rng.choice([None, "Acme"]),
        "model": rng.choice([None, "", "One", "One", "one", "Two"]),
        "os_version": rng.choice([None, "", "9", "10", "10"]),
        "kernel_version": rng.choice([None, *EDGE_CASE_TEXTS, "k" * 8000]),
        "is_root": rng.choice([None, True, False]),
        "created_at": rng.choice(
            [None, timestamp_at(9000.000001), timestamp_at(0, -400)]
        ),
    }


def _generate_edge_case_text_sample(rng: random.Random, sample_id: int) -> dict:
    valid_times = ["2024-03-10", " 2024-03-10 02:30:00 ", "2024-02-29T23:59:59.123456"]
    malformed_times = ["2024-3-1", "2024-03-10 02:30", "2024-03-10T01:00:00Z"]
    malformed_times += ["2024-03-10\n", "10/03/2024"]
    out_of_range_times = [
        "2023-02-29",
        "0000-00-00",
        "2024-03-10 24:00:00",
        "2024-03-10 01:00:60",
    ]
    numeric_strings = ["1", " -1.5 ", "+.5", "5.", "1e2", "1E-2"]
    numeric_strings += ["12,5", "40%", "nan", "inf", "1d", "١", "\t1"]
    return {
        **{name: rng.choice([None, "", *numeric_strings]) for name in _TEXT_COLUMNS},
        "id": sample_id,
        "timestamp": rng.choice(
            [None, "", *valid_times * 4, *malformed_times, *out_of_range_times]
        ),
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows_with_duplicates = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows_with_duplicates, len(rows_with_duplicates))
