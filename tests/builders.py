"""Small hand-built input tables.  All ids, names, pages and bodies are made up for
the tests."""

from __future__ import annotations

import datetime as dt
import json

from reachlens.sources.tables import SCHEMAS

RUN = dt.datetime(2026, 7, 1, 2, 0, 0)


def resp(source, resource, entity, body, item=None, page=0, attempt=0, status=200, ts=RUN):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (source, resource, entity, item, page, attempt, status, text, ts)


def responses(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["responses"])


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def profile_page(entries: list[str], h_index: str | None = None) -> str:
    metrics = ""
    if h_index is not None:
        metrics = (
            '<table id="gsc_rsb_st"><tr><td>Citations</td><td>90</td></tr>'
            f'<tr><td><a href="#">h-index</a></td><td>{h_index}</td><td>5</td></tr></table>'
        )
    return f"<html><body>{metrics}<table>{''.join(entries)}</table></body></html>"


def entry(title="T", line="A One - Venue", cites="3", year="2021", gray=True):
    gray_div = f'<div class="gs_gray">{line}</div>' if gray else ""
    return (
        f'<tr class="gsc_a_tr"><td><a class="gsc_a_at" href="#">{title}</a>{gray_div}</td>'
        f'<td><a href="#" class="gsc_a_ac gs_ibl">{cites}</a></td>'
        f'<td><span class="gsc_a_h gsc_a_hc">{year}</span></td></tr>'
    )
