"""Pure Python reference implementations of jobs not expressible in SQL, for small inputs."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import pairwise
from statistics import fmean, pstdev


def group_by(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def drop_null_keys(samples: Iterable[dict]) -> list[dict]:
    return [
        row
        for row in samples
        if row["timestamp"] is not None and row["device_id"] is not None
    ]


def distinct(samples: Iterable[dict]) -> list[dict]:
    return list({row["id"]: row for row in drop_null_keys(samples)}.values())


def get_device_histories(samples: Iterable[dict]) -> Iterable[list[dict]]:
    sorted_rows = sorted(
        distinct(samples), key=lambda row: (row["timestamp"], row["id"])
    )
    return group_by(sorted_rows, lambda row: row["device_id"]).values()


def is_not_null_or_nan(value: object) -> bool:
    return value is not None and value == value


def level(row: dict) -> float:
    """Return the battery level, mapping null to NaN so that it fails every threshold check."""
    return math.nan if row["battery_level"] is None else row["battery_level"]


def labels(devices: Iterable[dict], device_id: int, *columns: str) -> set[tuple]:
    values = (
        tuple(row[name] for name in columns)
        for row in devices
        if row["id"] == device_id
    )
    return set(filter(all, values))


def iter_level_steps(samples: Iterable[dict]) -> Iterator[tuple[dict, dict, float]]:
    for history in get_device_histories(samples):
        for prev, curr in pairwise(history):
            seconds = (curr["timestamp"] - prev["timestamp"]).total_seconds()
            if (
                0 < seconds <= 3600
                and 0 <= level(prev) <= 100
                and 0 <= level(curr) <= 100
            ):
                yield prev, curr, seconds / 3600


def drain_steps(samples: Iterable[dict]) -> list[tuple[dict, dict, float]]:
    return [
        step
        for step in iter_level_steps(samples)
        if step[0]["charger"] == step[1]["charger"] == "unplugged"
    ]


def downsample(samples: Iterable[dict], gap_seconds: int = 900) -> list[list]:
    downsampled = []
    for history in get_device_histories(samples):
        last_ts = None
        for row in history:
            if (
                last_ts is None
                or (row["timestamp"] - last_ts).total_seconds() >= gap_seconds
            ):
                last_ts = row["timestamp"]
                reading = (
                    None
                    if row["battery_level"] is None
                    else float(row["battery_level"])
                )
                downsampled.append([row["id"], row["device_id"], last_ts, reading, 0])
            downsampled[-1][-1] += 1
    return downsampled


def compute_low_battery_risks(
    samples: list[dict], devices: list[dict], horizon: int = 30
) -> list[tuple]:
    transitions = defaultdict(list)
    for prev, curr, _ in iter_level_steps(samples):
        if prev["charger"] == "unplugged" and level(prev) > 15:
            for (brand,) in labels(devices, prev["device_id"], "brand"):
                transitions[brand, math.ceil(level(prev))].append(curr)

    def get_risk(brand: str, row: dict) -> float:
        if level(row) <= 15:
            return 1.0
        return risk.get((brand, math.ceil(level(row))), 0.0) * (
            row["charger"] == "unplugged"
        )

    risk = {}
    for _ in range(horizon):
        risk = {
            key: fmean(get_risk(key[0], row) for row in rows)
            for key, rows in transitions.items()
        }
    return [(*key, len(rows), risk[key]) for key, rows in transitions.items()]


def drain_effects(
    samples: list[dict], devices: list[dict], iterations: int = 20
) -> list[tuple]:
    observations = [
        {
            "model": model,
            "os_version": version,
            "hours": hours,
            "drop": max(level(a) - level(b), 0),
        }
        for a, b, hours in drain_steps(samples)
        for model, version in labels(devices, a["device_id"], "model", "os_version")
    ]
    effects, counts = defaultdict(lambda: 1.0), {}
    for factor, other in [
        ("model", "os_version"),
        ("os_version", "model"),
    ] * iterations:
        for value, rows in group_by(
            observations, lambda row, name=factor: row[name]
        ).items():
            exposure = sum(row["hours"] * effects[other, row[other]] for row in rows)
            total_drain = sum(row["drop"] for row in rows)
            effects[factor, value] = total_drain / exposure if exposure else 0.0
            counts[factor, value] = len(rows)
    return [(*key, count, effects[key]) for key, count in counts.items()]


def compute_sigma_clipped_baselines(
    samples: list[dict], devices: list[dict], sigmas: float = 3.0, iterations: int = 10
) -> list[tuple]:
    readings = defaultdict(list)
    for row in drop_null_keys(samples):
        if row["temperature"] is not None and math.isfinite(row["temperature"]):
            for (model,) in labels(devices, row["device_id"], "model"):
                readings[model].append(row["temperature"])
    baselines = []
    for model, values in readings.items():
        inliers = values
        for _ in range(iterations):
            mean, max_deviation = fmean(inliers), sigmas * pstdev(inliers)
            inliers = [value for value in inliers if abs(value - mean) <= max_deviation]
        mean, outliers = fmean(inliers), [
            value for value in values if value not in inliers
        ]
        n_hot = sum(value > mean for value in outliers)
        n_cold = sum(value < mean for value in outliers)
        baselines.append(
            (model, len(values), len(inliers), mean, pstdev(inliers), n_hot, n_cold)
        )
    return baselines


def iter_evening_outcomes(samples: list[dict]) -> Iterator[tuple[dict, bool]]:
    daytime_rows = (
        row
        for row in distinct(samples)
        if (row["battery_state"], row["charger"]) == ("Discharging", "unplugged")
        and row["timestamp"].hour < 18
    )
    for day_rows in group_by(
        daytime_rows, lambda row: (row["device_id"], row["timestamp"].date())
    ).values():
        low_battery_times = [row["timestamp"] for row in day_rows if level(row) <= 15]
        for row in day_rows:
            if 15 < level(row) <= 100:
                yield row, any(ts > row["timestamp"] for ts in low_battery_times)


def iter_minutes_to_full(samples: list[dict]) -> Iterator[tuple[dict, float]]:
    for history in get_device_histories(samples):
        full_charge_times = [row["timestamp"] for row in history if level(row) == 100]
        unplugged_times = [
            row["timestamp"] for row in history if row["charger"] == "unplugged"
        ]
        for row in history:
            start_ts = row["timestamp"]
            full_ts = min(
                (ts for ts in full_charge_times if ts > start_ts), default=None
            )
            if row["battery_state"] == "Charging" and 0 <= level(row) < 100 and full_ts:
                minutes = (full_ts - start_ts).total_seconds() / 60
                if minutes <= 360 and not any(
                    start_ts < ts < full_ts for ts in unplugged_times
                ):
                    yield row, minutes
