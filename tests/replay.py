"""Brute-force, row-at-a-time versions of the windowed and per-car jobs,
used to check the distributed operators on small inputs."""

from __future__ import annotations

from collections import defaultdict

MINUTE = 60_000_000


def micros(ts):
    import pandas as pd

    t = pd.Timestamp(ts)
    if t.tzinfo is not None:
        t = t.tz_convert("UTC").tz_localize(None)
    return t.value // 1000


def replay_counter(alerts, batch_of, length=15 * MINUTE, slide=MINUTE, delay=MINUTE):
    """Replay alerts batch by batch as an update-mode counter would.

    ``alerts``: dicts with event_time (micros or None), color, speed, gear, rpm.
    Returns ({window_start: measures}, dropped_pairs, update_log).
    """
    batches = defaultdict(list)
    for a in alerts:
        if a["event_time"] is not None:
            batches[batch_of(a)].append(a)
    state: dict[int, dict] = {}
    log = []
    seen_max = None
    dropped = 0
    for b in sorted(batches):
        wm = None if seen_max is None else seen_max - delay
        touched = set()
        for a in batches[b]:
            t = a["event_time"]
            last_start = t - (t % slide)
            start = last_start
            while start + length > t:
                if wm is None or start + length > wm:
                    m = state.setdefault(start, {"n": 0, "black": 0, "white": 0, "silver": 0,
                                                 "speed": None, "gear": None, "rpm": None})
                    m["n"] += 1
                    c = a["color"]
                    c = None if c is None else c.strip(" ").lower()
                    m["black"] += c == "black"
                    m["white"] += c == "white"
                    m["silver"] += c in ("gray", "grey", "silver")
                    for k in ("speed", "gear", "rpm"):
                        if a[k] is not None:
                            m[k] = a[k] if m[k] is None else max(m[k], a[k])
                    touched.add(start)
                else:
                    dropped += 1
                start -= slide
        for s in sorted(touched):
            log.append((b, s, dict(state[s])))
        bmax = max(a["event_time"] for a in batches[b])
        seen_max = bmax if seen_max is None else max(seen_max, bmax)
    return state, dropped, log


def replay_sessions(rows, gap):
    """rows: (car, t, alert, speed) -> {(car, start): [last, n, alerts, max_speed]}"""
    out = {}
    by_car = defaultdict(list)
    for r in rows:
        if r[1] is not None:
            by_car[r[0]].append(r)
    for car, rs in by_car.items():
        rs.sort(key=lambda r: r[1])
        cur = None
        prev = None
        for _, t, alert, speed in rs:
            if prev is None or t - prev >= gap:
                cur = out.setdefault((car, t), [t, 0, 0, None])
            cur[0] = t
            cur[1] += 1
            cur[2] += bool(alert)
            if speed is not None:
                cur[3] = speed if cur[3] is None else max(cur[3], speed)
            prev = t
    return out


def replay_runs(rows, step, member):
    """rows: (car, t, tiebreak, speed) -> {(car, start): [end, n, max_speed]}"""
    out = {}
    by_car = defaultdict(list)
    for r in rows:
        if r[1] is not None:
            by_car[r[0]].append(r)
    for car, rs in by_car.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        cur = None
        prev = None
        for _, t, _, speed in rs:
            inside = member(speed)
            if inside and cur is not None and t - prev <= step:
                cur[0] = t
                cur[1] += 1
                cur[2] = max(cur[2], speed)
            elif inside:
                # Runs starting at the same instant share the key and are merged.
                cur = out.get((car, t))
                if cur is None:
                    cur = out[(car, t)] = [t, 1, speed]
                else:
                    cur[1] += 1
                    cur[2] = max(cur[2], speed)
            else:
                cur = None
            prev = t
    return out
