"""Random records written in the delivered dialect split back exactly, whole or in chunks."""

from hypothesis import given, settings
from hypothesis import strategies as st

from riskmart.sources.dialect import START, cut_points, scan, split_records

FIELD_TEXT = st.text(alphabet=st.sampled_from(list("ab ,'\\\"\r\n\té")), max_size=8)
RECORDS = st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=4), max_size=6)


def encode_field(field: str) -> str:
    """Quote a field when the dialect needs it: doubled quotes and escaped backslashes."""
    if field == "" or field[0] == "'" or any(c in field for c in ",\\\r\n'"):
        return "'" + field.replace("\\", "\\\\").replace("'", "''") + "'"
    return field


def encode(records, line_end: str, final: bool) -> str:
    lines = [",".join(encode_field(f) for f in rec) for rec in records]
    text = line_end.join(lines)
    return text + line_end if final and records else text


def expected(records):
    return [list(rec) for rec in records]


@settings(max_examples=300, deadline=None)
@given(RECORDS, st.sampled_from(["\n", "\r\n"]), st.booleans())
def test_round_trip(records, line_end, final):
    assert split_records(encode(records, line_end, final)) == expected(records)


@settings(max_examples=300, deadline=None)
@given(RECORDS, st.sampled_from(["\n", "\r\n"]), st.integers(min_value=1, max_value=12))
def test_chunks_chain_to_the_whole(records, line_end, size):
    text = encode(records, line_end, True)
    cuts = cut_points(text, size) + [len(text)]
    state, glued = START, []
    for a, b in zip(cuts, cuts[1:]):
        pieces, state = scan(text[a:b], state)
        for fields, starts, _ in pieces:
            if starts:
                glued.append(list(fields))
            else:
                glued[-1][-1] += fields[0]
                glued[-1].extend(fields[1:])
    assert glued == split_records(text)
