"""Brute-force replays of the call log, one request at a time, for testing.

These follow the workflow rules literally with Python loops over small
tables; the Spark jobs must produce the same outcomes with set operations.
"""

from __future__ import annotations

import json
import os
import re
from datetime import date

import pyarrow.parquet as pq

CLOCK = re.compile(r"^([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$")
METHODS = ["Insurance", "Credit Card", "Cash", "Bank Transfer"]
MARKERS = {"savepoint", "rollback_to", "commit", "rollback"}


def rows(base: str, table: str) -> list[dict]:
    return pq.read_table(os.path.join(base, f"{table}.parquet")).to_pylist()


def pad(t):
    if t is None:
        return None
    m = CLOCK.match(t)
    if not m:
        return None
    h, mi, s = int(m.group(1)), int(m.group(2)), int(m.group(4) or 0)
    if h > 23 or mi > 59 or s > 59:
        return None
    return f"{h:02d}:{mi:02d}:{s:02d}"


def canon(v, allowed):
    if v is None:
        return None
    for a in allowed:
        if v.strip(" ").lower() == a.lower():
            return a
    return None


class Args(dict):
    """Call arguments; a NULL argument struct reads as all fields NULL."""

    def __missing__(self, key):
        return None


def args(call: dict, name: str) -> Args:
    return Args(call[name] or {})


def calls(base: str) -> list[dict]:
    seen = {}
    for r in rows(base, "procedure_calls"):
        seen.setdefault(r["request_seq"], r)
    return [seen[k] for k in sorted(seen)]


def held_slots(appts) -> set:
    out = set()
    for a in appts:
        st = (a["status"] or "").strip(" ").lower()
        if st in ("scheduled", "completed"):
            t = pad(a["appointment_time"])
            if t is not None:
                out.add((a["doctor_id"], a["appointment_date"], t))
    return out


def book(base: str) -> dict[int, tuple]:
    appts = rows(base, "appointments")
    patients = {r["patient_id"] for r in rows(base, "patients")}
    doctors = {r["doctor_id"] for r in rows(base, "doctors")}
    held = held_slots(appts)
    next_id = max(a["appointment_id"] for a in appts) + 1
    out = {}
    for c in calls(base):
        if c["call"] != "book_appointment" or c["txn_id"] is not None:
            continue
        b = args(c, "booking")
        slot = (b["doctor_id"], b["appointment_date"], pad(b["appointment_time"]))
        if b["patient_id"] is None or b["patient_id"] not in patients:
            out[c["request_seq"]] = ("rejected", "unknown_patient", None)
        elif b["doctor_id"] is None or b["doctor_id"] not in doctors:
            out[c["request_seq"]] = ("rejected", "unknown_doctor", None)
        elif b["appointment_date"] is None or slot[2] is None:
            out[c["request_seq"]] = ("rejected", "invalid", None)
        elif slot in held:
            out[c["request_seq"]] = ("rejected", "slot_taken", None)
        else:
            held.add(slot)
            out[c["request_seq"]] = ("accepted", None, next_id)
            next_id += 1
    return out


def complete(base: str) -> dict[int, tuple]:
    appts = {a["appointment_id"]: a for a in rows(base, "appointments")}
    bills = rows(base, "billing")
    bill_of = {}
    for b in bills:
        k = b["appointment_id"]
        bill_of[k] = min(bill_of.get(k, b["bill_id"]), b["bill_id"])
    next_bill = max(b["bill_id"] for b in bills) + 1
    out = {}
    for c in calls(base):
        if c["call"] != "complete_visit" or c["txn_id"] is not None:
            continue
        v = args(c, "completion")
        a = v["appointment_id"]
        if v["amount_eur"] is None or v["amount_eur"] < 0:
            out[c["request_seq"]] = ("rejected", "invalid_amount", a, None)
        elif canon(v["payment_method"], METHODS) is None:
            out[c["request_seq"]] = ("rejected", "invalid_method", a, None)
        elif a is None or a not in appts:
            out[c["request_seq"]] = ("rejected", "unknown_appointment", a, None)
        else:
            if a not in bill_of:
                bill_of[a] = next_bill
                next_bill += 1
            out[c["request_seq"]] = ("accepted", None, a, bill_of[a])
    return out


def current(docs: list[dict], key: str, date_col: str) -> dict:
    best = {}
    for d in docs:
        k = d[key]
        cur = best.get(k)
        if cur is None or (d[date_col], d["document"]) > (cur[date_col], cur["document"]):
            best[k] = d
    return best


def save_notes(base: str, as_of: date) -> dict[str, tuple]:
    appts = {a["appointment_id"]: a for a in rows(base, "appointments")}
    stored = current(rows(base, "clinical_notes"), "note_id", "visit_date")
    last = {}
    for c in calls(base):
        if c["call"] != "save_clinical_note" or c["txn_id"] is not None:
            continue
        n = args(c, "note")
        if n["appointment_id"] is None or n["appointment_id"] not in appts:
            continue
        if (len(n["subjective"] or "") > 500 or len(n["doctor_comment"] or "") > 500
                or len(n["blood_pressure"] or "") > 20):
            continue
        last[f"note_app_{n['appointment_id']}"] = n
    out = {}
    for note_id, n in last.items():
        owner = stored.get(note_id) or appts[n["appointment_id"]]
        out[note_id] = (owner["patient_id"], owner["doctor_id"], owner["appointment_id"], as_of, n["subjective"],
                        n["blood_pressure"], n["heart_rate_bpm"], 1 if n["follow_up_required"] == 1 else 0,
                        n["follow_up_weeks"], n["doctor_comment"])
    return out


def _valid_json(text):
    try:
        json.loads(text)
        return True
    except (TypeError, ValueError):
        return False


def save_labs(base: str, as_of: date) -> dict[str, tuple]:
    appts = {a["appointment_id"]: a for a in rows(base, "appointments")}
    stored = current(rows(base, "lab_results"), "lab_id", "test_date")
    owner, last = {}, {}
    for c in calls(base):
        if c["call"] != "save_lab_result" or c["txn_id"] is not None:
            continue
        lab = args(c, "lab")
        if lab["appointment_id"] is None or lab["appointment_id"] not in appts:
            continue
        if lab["results_text"] is not None and not _valid_json(lab["results_text"]):
            continue
        if (len(lab["lab_id"] or "") > 20 or len(lab["test_type"] or "") > 50 or len(lab["status"] or "") > 40
                or len(lab["findings"] or "") > 500):
            continue
        lid = lab["lab_id"]
        if lid not in owner:
            s = stored.get(lid)
            if s is not None:
                owner[lid] = (s["patient_id"], s["doctor_id"], s["appointment_id"])
            else:
                a = appts[lab["appointment_id"]]
                owner[lid] = (a["patient_id"], a["doctor_id"], a["appointment_id"])
        last[lid] = lab
    out = {}
    for lid, lab in last.items():
        res = None if lab["results_text"] is None else json.loads(lab["results_text"])
        out[lid] = owner[lid] + (lab["test_type"], as_of, lab["status"], lab["findings"], res)
    return out


def undone(txn_calls: list[dict]) -> set[int]:
    """Sequence numbers undone by rollbacks to savepoints within one transaction."""
    gone = set()
    for i, c in enumerate(txn_calls):
        if c["call"] != "rollback_to":
            continue
        target = None
        for p in txn_calls[:i]:
            if p["call"] == "savepoint" and p["savepoint_name"] == c["savepoint_name"]:
                target = p["request_seq"]
        if target is None:
            continue
        for p in txn_calls[:i]:
            if target < p["request_seq"]:
                gone.add(p["request_seq"])
    return gone


def transactions(base: str) -> dict[int, tuple]:
    by_txn = {}
    for c in calls(base):
        if c["txn_id"] is not None:
            by_txn.setdefault(c["txn_id"], []).append(c)
    out = {}
    for t, cs in by_txn.items():
        gone = undone(cs)
        outcome = "open"
        for c in cs:
            if c["call"] == "commit":
                outcome = "committed"
                break
            if c["call"] == "rollback":
                outcome = "rolled_back"
                break
        eff = sum(1 for c in cs if c["call"] not in MARKERS and c["request_seq"] not in gone)
        out[t] = (outcome, eff, max(c["request_seq"] for c in cs))
    return out


def register_and_book(base: str, as_of: date) -> dict[int, tuple]:
    """Replay transactions in log order; other transactions' rows become visible
    when they commit, standalone bookings when accepted."""
    appts = rows(base, "appointments")
    patients = {r["patient_id"] for r in rows(base, "patients")}
    doctors = {r["doctor_id"] for r in rows(base, "doctors")}
    held = {s: -1 for s in held_slots(appts)}
    solo = book(base)
    log = calls(base)
    for c in log:
        if c["request_seq"] in solo and solo[c["request_seq"]][0] == "accepted":
            b = args(c, "booking")
            held.setdefault((b["doctor_id"], b["appointment_date"], pad(b["appointment_time"])), c["request_seq"])
    by_txn = {}
    for c in log:
        if c["txn_id"] is not None:
            by_txn.setdefault(c["txn_id"], []).append(c)
    gone = set()
    for cs in by_txn.values():
        gone |= undone(cs)
    committed_patients = set()
    committed_slots = set()
    pending = {}
    result = {}
    ended = set()
    for c in log:
        t = c["txn_id"]
        if t is None or t in ended:
            continue
        st = pending.setdefault(t, {"calls": [], "patients": set(), "slots": set(), "reg": None})
        s = c["request_seq"]
        if c["call"] == "register_patient":
            r = args(c, "registration")
            if s in gone:
                continue
            if st["reg"] is None:
                st["reg"] = r["patient_id"]
            bad = (r["patient_id"] is None or r["first_name"] is None or r["last_name"] is None
                   or r["date_of_birth"] is None or canon(r["gender"], ["Male", "Female"]) is None
                   or r["date_of_birth"] > as_of)
            if bad:
                problem = "invalid_patient"
            elif (r["patient_id"] in patients or r["patient_id"] in committed_patients
                  or r["patient_id"] in st["patients"]):
                problem = "duplicate_patient"
            else:
                problem = None
            st["patients"].add(r["patient_id"])
            st["calls"].append((s, problem))
        elif c["call"] == "book_appointment":
            if s in gone:
                continue
            b = args(c, "booking")
            slot = (b["doctor_id"], b["appointment_date"], pad(b["appointment_time"]))
            if b["patient_id"] is None or (b["patient_id"] not in patients and b["patient_id"] not in st["patients"]):
                problem = "unknown_patient"
            elif b["doctor_id"] is None or b["doctor_id"] not in doctors:
                problem = "unknown_doctor"
            elif b["appointment_date"] is None or slot[2] is None:
                problem = "invalid"
            elif (slot in held and held[slot] < s) or slot in committed_slots or slot in st["slots"]:
                problem = "slot_taken"
            else:
                problem = None
                st["slots"].add(slot)
            st["calls"].append((s, problem))
        elif c["call"] == "commit":
            ended.add(t)
            problems = [p for _, p in sorted(st["calls"]) if p is not None]
            if problems:
                result[t] = ("rejected", problems[0], st["reg"], 0)
            else:
                committed_patients |= st["patients"]
                committed_slots |= st["slots"]
                result[t] = ("committed", None, st["reg"], len(st["slots"]))
        elif c["call"] == "rollback":
            ended.add(t)
            result[t] = ("rolled_back", None, st["reg"], 0)
    for t, st in pending.items():
        if t not in result:
            result[t] = ("open", None, st["reg"], 0)
    return result


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def patch(base: str) -> dict[str, tuple]:
    notes = current(rows(base, "clinical_notes"), "note_id", "visit_date")
    docs, counts = {}, {}
    for c in calls(base):
        if c["call"] != "patch_clinical_note" or c["txn_id"] is not None:
            continue
        p = args(c, "note_patch")
        n = notes.get(p["note_id"])
        if n is None:
            continue
        try:
            doc = json.loads(n["document"])
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        doc = docs.setdefault(p["note_id"], doc)
        if p["doctor_comment"] is not None:
            doc["doctor_comment"] = p["doctor_comment"]
        if p["follow_up_weeks"] is not None:
            doc["follow_up_weeks"] = p["follow_up_weeks"]
        counts[p["note_id"]] = counts.get(p["note_id"], 0) + 1
    return {k: (_text(d.get("subjective")), _text(d.get("doctor_comment")), _text(d.get("follow_up_weeks")), counts[k])
            for k, d in docs.items()}


def purge(base: str) -> set[tuple]:
    targets = {args(c, "purge")["patient_id"] for c in calls(base)
               if c["call"] == "purge_patient" and c["txn_id"] is None} - {None}
    out = {("patients", str(r["patient_id"])) for r in rows(base, "patients") if r["patient_id"] in targets}
    appts = {r["appointment_id"] for r in rows(base, "appointments") if r["patient_id"] in targets}
    out |= {("appointments", str(a)) for a in appts}
    for t, k in (("billing", "bill_id"), ("clinical_notes", "note_id"), ("treatment_records", "treatment_id"),
                 ("lab_results", "lab_id")):
        out |= {(t, str(r[k])) for r in rows(base, t) if r["patient_id"] in targets or r["appointment_id"] in appts}
    return out


def _fold(text: str) -> str:
    import unicodedata
    stripped = "".join(ch for ch in unicodedata.normalize("NFKD", text) if not unicodedata.combining(ch))
    return stripped.rstrip(" ").lower()


def rekey(base: str) -> set[tuple]:
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_email = {}
    for r in rows(base, "patients"):
        if r["email"] is not None:
            by_email.setdefault(_fold(r["email"]), set()).add(r["patient_id"])
    for ids in by_email.values():
        ids = sorted(ids)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    mapping = {p: find(p) for p in list(parent) if find(p) != p}
    out = set()
    for t, k in (("appointments", "appointment_id"), ("billing", "bill_id"), ("clinical_notes", "note_id"),
                 ("treatment_records", "treatment_id"), ("lab_results", "lab_id")):
        for r in rows(base, t):
            if r["patient_id"] in mapping:
                out.add((t, str(r[k]), r["patient_id"], mapping[r["patient_id"]]))
    return out


def register(base: str, as_of: date) -> dict[int, tuple]:
    patients = {r["patient_id"] for r in rows(base, "patients")}
    out = {}
    for c in calls(base):
        if c["call"] != "register_patient" or c["txn_id"] is not None:
            continue
        r = args(c, "registration")
        bad = (r["patient_id"] is None or r["first_name"] is None or r["last_name"] is None
               or r["date_of_birth"] is None or canon(r["gender"], ["Male", "Female"]) is None
               or r["date_of_birth"] > as_of)
        if bad:
            out[c["request_seq"]] = ("rejected", "invalid_patient", r["patient_id"])
        elif r["patient_id"] in patients:
            out[c["request_seq"]] = ("rejected", "duplicate_patient", r["patient_id"])
        else:
            patients.add(r["patient_id"])
            out[c["request_seq"]] = ("accepted", None, r["patient_id"])
    return out


class Replay:
    """All calls applied one by one, each on the tables as the calls before it left them."""

    def __init__(self, tables: dict[str, list[dict]], as_of: date):
        self.as_of = as_of
        self.doctors = {d["doctor_id"] for d in tables["doctors"]}
        self.patients = {p["patient_id"] for p in tables["patients"]}
        self.visits = {a["appointment_id"]: dict(a) for a in tables["appointments"]}
        self.notes = {k: dict(n) for k, n in current(tables["clinical_notes"], "note_id", "visit_date").items()}

    def run(self, log: list[dict]) -> dict[int, tuple]:
        by_txn: dict[int, list[dict]] = {}
        for c in log:
            if c["txn_id"] is not None:
                by_txn.setdefault(c["txn_id"], []).append(c)
        out = {c["request_seq"]: ("undone", None) for c in log if c["call"] not in MARKERS}
        ended = set()
        for c in log:
            if c["txn_id"] is None:
                done, new_id = self.apply(c)
                out[c["request_seq"]] = ("accepted" if done else "rejected", new_id)
            elif c["call"] in ("commit", "rollback") and c["txn_id"] not in ended:
                ended.add(c["txn_id"])
                if c["call"] == "commit":
                    own = by_txn[c["txn_id"]]
                    gone = undone(own)
                    own = [x for x in own if x["call"] not in MARKERS and x["request_seq"] not in gone]
                    before = set(self.patients), {k: dict(v) for k, v in self.visits.items()}
                    results = [self.apply(x) for x in own]
                    if not all(done for done, _ in results):
                        self.patients, self.visits = before
                        results = [(False, None)] * len(own)
                    for x, (done, new_id) in zip(own, results, strict=True):
                        out[x["request_seq"]] = ("accepted" if done else "rejected", new_id)
        return out

    def apply(self, c: dict) -> tuple[bool, int | None]:
        return getattr(self, c["call"])(c)

    def book_appointment(self, c):
        b = args(c, "booking")
        slot = (b["doctor_id"], b["appointment_date"], pad(b["appointment_time"]))
        if (b["patient_id"] not in self.patients or b["doctor_id"] not in self.doctors or None in slot
                or any((a["doctor_id"], a["appointment_date"]) == slot[:2] and slot in held_slots([a])
                       for a in self.visits.values())):
            return False, None
        new_id = max(self.visits, default=0) + 1
        self.visits[new_id] = {**b, "appointment_id": new_id, "status": "Scheduled"}
        return True, new_id

    def complete_visit(self, c):
        a = args(c, "completion")
        done = (a["appointment_id"] in self.visits and a["amount_eur"] is not None and a["amount_eur"] >= 0
                and canon(a["payment_method"], METHODS) is not None)
        if done:
            self.visits[a["appointment_id"]]["status"] = "Completed"
        return done, None

    def save_clinical_note(self, c):
        n = args(c, "note")
        if n["appointment_id"] not in self.visits or any(len(n[k] or "") > most for k, most in (
                ("subjective", 500), ("doctor_comment", 500), ("blood_pressure", 20))):
            return False, None
        note_id = f"note_app_{n['appointment_id']}"
        owner = self.notes.get(note_id) or self.visits[n["appointment_id"]]
        self.notes[note_id] = {"patient_id": owner["patient_id"], "appointment_id": n["appointment_id"],
                               "document": json.dumps({"doctor_comment": n["doctor_comment"]})}
        return True, None

    def save_lab_result(self, c):
        lab = args(c, "lab")
        return (lab["appointment_id"] in self.visits and lab["lab_id"] is not None
                and (lab["results_text"] is None or _valid_json(lab["results_text"]))
                and not any(len(lab[k] or "") > most for k, most in (
                    ("lab_id", 20), ("test_type", 50), ("status", 40), ("findings", 500)))), None

    def patch_clinical_note(self, c):
        p = args(c, "note_patch")
        text = self.notes.get(p["note_id"], {}).get("document")
        if not _valid_json(text) or not isinstance(json.loads(text), dict):
            return False, None
        if p["doctor_comment"] is not None:
            self.notes[p["note_id"]]["document"] = json.dumps({**json.loads(text), "doctor_comment": p["doctor_comment"]})
        return True, None

    def register_patient(self, c):
        r = args(c, "registration")
        if (any(r[k] is None for k in ("patient_id", "first_name", "last_name", "date_of_birth"))
                or r["date_of_birth"] > self.as_of or canon(r["gender"], ["Male", "Female"]) is None
                or r["patient_id"] in self.patients):
            return False, None
        self.patients.add(r["patient_id"])
        return True, None

    def purge_patient(self, c):
        who = args(c, "purge")["patient_id"]
        self.patients.discard(who)
        gone = {k for k, a in self.visits.items() if a["patient_id"] == who}
        self.visits = {k: a for k, a in self.visits.items() if k not in gone}
        self.notes = {k: n for k, n in self.notes.items() if n["patient_id"] != who and n["appointment_id"] not in gone}
        return True, None
