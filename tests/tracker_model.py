"""A sequential model of the tracking tool, for tests.

Commands are applied one at a time, exactly as a person issuing them would
see it: resolve the name (creating an unknown task), close what is open on
the timeline, open a new entry.  The Spark jobs must give the same tables.
"""

from __future__ import annotations

LIMIT = 255


def seconds_of_day(ts) -> int:
    return ts.hour * 3600 + ts.minute * 60 + ts.second


def replay(tasks: list[dict], entries: list[dict], commands: list[dict], by_worker: bool):
    """Return (tasks, entries, rejected) after applying the log."""
    tasks = [dict(t) for t in tasks]
    entries = [dict(e) for e in entries]
    seen = {}
    for c in commands:
        seen.setdefault(c["seq"], c)
    rejected = {}
    ordered = []
    for seq, c in seen.items():
        if c["action"] not in ("start", "stop"):
            rejected[seq] = "action"
        elif c["ts"] is None:
            rejected[seq] = "no_time"
        else:
            ordered.append(c)
    ordered.sort(key=lambda c: (c["ts"], c["seq"]))
    next_task = max((t["id"] for t in tasks), default=0)
    next_entry = max((e["id"] for e in entries), default=0)
    by_name: dict[str, list[dict]] = {}
    for t in tasks:
        if t["name"] is not None:
            by_name.setdefault(t["name"].lower(), []).append(t)
    running: dict[object, list[dict]] = {}
    for e in entries:
        if e["stop"] is None:
            running.setdefault(e["worker_id"] if by_worker else None, []).append(e)
    for c in ordered:
        task_id = None
        name = c["task_name"]
        if c["action"] == "start" and name:
            key = name.lower()
            hits = by_name.get(key, [])
            if len(hits) >= 2:
                rejected[c["seq"]] = "ambiguous"
                continue
            if len(hits) == 1:
                task_id = hits[0]["id"]
            elif len(name) > LIMIT:
                rejected[c["seq"]] = "too_long"
                continue
            else:
                next_task += 1
                task = {"id": next_task, "project_id": None, "name": name, "link": None, "task_type_id": None}
                tasks.append(task)
                by_name.setdefault(key, []).append(task)
                task_id = next_task
        timeline = c["worker_id"] if by_worker else None
        for e in running.pop(timeline, []):
            e["stop"] = seconds_of_day(c["ts"])
        if c["action"] == "start":
            next_entry += 1
            entry = (
                {
                    "id": next_entry,
                    "task_id": task_id,
                    "date": c["ts"].date(),
                    "start": seconds_of_day(c["ts"]),
                    "stop": None,
                    "invoiced": False,
                    "worker_id": c["worker_id"],
                    "seq": c["seq"],
                    "task_name": name,
                }
            )
            entries.append(entry)
            running.setdefault(timeline, []).append(entry)
    return tasks, entries, rejected


def late_seqs(commands: list[dict], delay) -> set:
    """Commands whose ts is more than ``delay`` before the greatest ts of any smaller seq."""
    late = set()
    best = None
    for seq in sorted({c["seq"] for c in commands}):
        rows = [c for c in commands if c["seq"] == seq]
        ts = rows[0]["ts"]
        if ts is not None and best is not None and ts < best - delay:
            late.add(seq)
        for c in rows:
            if c["ts"] is not None and (best is None or c["ts"] > best):
                best = c["ts"]
    return late
