"""Pure-Python reference for the text, date and key rules."""

import re
from collections import defaultdict
from datetime import date, datetime

STUDENT_KEY = ("full_name", "email")
PROGRESS_KEY = (*STUDENT_KEY, "subject", "center", "progress_date")


def strip(text):
    return None if text is None else text.strip()


def normalize(text):
    return " ".join((text or "").split()).lower()


def code(text):
    return (text or "").strip().upper()


def blank(text):
    return code(text) in ("", "NAN", "NONE", "NULL")


def contacts(row):
    digits = re.sub("[^0-9]", "", row["tel"] or "")
    emails = [] if blank(row["email"]) else [("email", row["email"].strip().lower())]
    return emails + [("tel", digits[-10:])] * (len(digits) >= 10)


def select_fields(row, columns):
    return {column: row.get(column) for column in columns}


def get_key(row, key_columns):
    return tuple(row.get(column) for column in key_columns)


def group_by_key(rows, key_columns):
    groups = defaultdict(list)
    for row in rows:
        groups[get_key(row, key_columns)].append(row)
    return groups


def anti_join(rows, existing_rows, key_columns):
    existing_by_key = group_by_key(existing_rows, key_columns)
    return [row for row in rows if get_key(row, key_columns) not in existing_by_key]


def furthest(rows):
    """Return the row with the highest level, then worksheet number, keeping the first on ties."""
    return max(
        rows, key=lambda row: [(row[n] is not None, row[n]) for n in ("lvs", "wks_no")]
    )


def file_month(file_name):
    months = [
        n
        for n in range(1, 13)
        if date(2000, n, 1).strftime("%b").upper() in file_name.upper()
    ]
    date_suffix = re.sub(r"(?i)\.(csv|xlsx)\Z", "", file_name)[-4:]
    if months and re.fullmatch("[0-9]{4}", date_suffix):
        return date(2000 + int(date_suffix[2:]) - (months[0] == 12), months[0], 1)
    return None


def parse_date(text):
    iso_pattern = r"(?a)(\d{4})-(\d\d)-(\d\d)(?:\s+(\d\d):(\d\d):(\d\d))?"
    try:
        if iso_match := re.fullmatch(iso_pattern, text or ""):
            return datetime(*map(int, iso_match.groups("0"))).date()
        if re.fullmatch(r"(?a)\d\d?/\d\d?/(\d\d|\d{4})", text or ""):
            month, day, year = text.split("/")
            century = 0 if len(year) == 4 else 1900 if year >= "70" else 2000
            return date(century + int(year), int(month), int(day))
    except ValueError:
        pass
    return None


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, right in enumerate(b):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left != right),
                )
            )
    return costs[-1]


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
