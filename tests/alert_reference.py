"""Alert evaluation written as a plain loop over instants, for checking the DataFrame version."""
import math
from collections import defaultdict

LABELS = ("job", "instance", "topic", "partition", "consumergroup", "state", "dag_id", "task_id")

def series_text(labels):
    return ",".join(f"{k}={labels[k]}" for k in sorted(LABELS) if labels.get(k) is not None)

def evaluate(samples, rules):
    """samples: list of (us, metric, labels dict, value); rules: list of dicts."""
    lo = min(s[0] for s in samples); hi = max(s[0] for s in samples)
    by_series = defaultdict(set)
    for us, m, lab, v in samples:
        by_series[(m, tuple(lab.get(k) for k in LABELS))].add((us, v))
    by_series = {k: sorted(v) for k, v in by_series.items()}
    def window(pts, t):
        return [p for p in pts if t - 300_000_000 < p[0] <= t]
    def last(pts, t):
        w = window(pts, t)
        return max(w)[1] if w else None
    def rate(pts, t):
        w = window(pts, t)
        if len(w) < 2: return None
        inc = 0.0
        for (u1, v1), (u2, v2) in zip(w, w[1:]):
            inc += (v2 - v1) if v2 >= v1 else v2
        secs = (w[-1][0] - w[0][0]) / 1e6
        return inc / secs if secs > 0 else None
    out = {}
    timeline = []
    for r in rules:
        step = r["interval_seconds"] * 1_000_000
        ts = list(range(lo + (-lo) % step, hi - hi % step + 1, step))
        for (m, labt), pts in by_series.items():
            if m != r["metric"]: continue
            lab = dict(zip(LABELS, labt))
            states = []
            run_start = None
            for t in ts:
                if r["reduce"] == "last": val = last(pts, t)
                elif r["reduce"] == "rate_5m": val = rate(pts, t)
                else:
                    num = last(pts, t)
                    dens = [p for (m2, l2), p in by_series.items() if m2 == r["denominator"] and dict(zip(LABELS, l2))["instance"] == lab["instance"]]
                    den = last(sorted(x for p in dens for x in p), t) if dens else None
                    val = 100.0 * num / den if (num is not None and den not in (None, 0)) else None
                if val is None:
                    breach = r["no_data"] == "alerting"
                else:
                    breach = (val > r["threshold"]) if r["op"] == ">" else (val < r["threshold"])
                if breach:
                    if run_start is None: run_start = t
                    st = "alerting" if t - run_start >= r["for_seconds"] * 1_000_000 else "pending"
                else:
                    run_start = None
                    st = "no_data" if (val is None and r["no_data"] == "no_data") else "normal"
                states.append((t, st, val))
            key = (r["rule"], series_text(lab))
            firings = 0; first = None; prev = None
            for t, st, val in states:
                if st == "alerting" and prev != "alerting":
                    firings += 1
                if st == "alerting" and first is None: first = t
                if prev is None or prev != st:
                    timeline.append((r["rule"], key[1], t, st, val, r["severity"]))
                prev = st
            out[key] = (firings, first, states[-1][1] if states else None)
    return out, timeline
