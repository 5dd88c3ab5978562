"""Field rules for saved job-board pages, applied to one parsed page.

Selectors are kept together in :data:`LIST_SELECTORS` and
:data:`DETAIL_SELECTORS`. Functions return raw values (``None`` when the
element is absent); defaults such as 'N/A' or '未知' are applied later as
Spark expressions so they stay visible in the plan.
"""

from __future__ import annotations

import re

from .html_dom import Element, page_title, parse, release

GTM = "data-gtm-joblist"

#: Search-result page selectors (attribute values of data-gtm-joblist and classes).
LIST_SELECTORS = {
    "card_class": "info-container",
    "date_class": "date-container",
    "title_gtm": "職缺-職缺名稱",
    "company_gtm": "職缺-公司名稱",
    "industry_gtm": "職缺-產業",
    "info_tags_class": "info-tags",
    "location_gtm": "職缺-地區",
    "experience_gtm": "職缺-經歷",
    "education_gtm": "職缺-學歷",
    "salary_gtm": "職缺-薪資",
    "other_tags_class": "info-othertags",
}

#: Posting page selectors and the row labels read from them.
DETAIL_SELECTORS = {
    "description_class": "job-description__content",
    "description_heading": "工作內容",
    "description_table_class": "job-description-table",
    "requirement_table_class": "job-requirement-table",
    "row_class": "list-row",
    "label_classes": ("h3",),
    "value_classes": ("t3", "mb-0"),
    "category_item_class": "category-item",
    "popper_class": "v-popper",
    "tools_class": "tools",
    "skills_class": "skills",
    "languages_label": "語文條件",
    "other_label": "其他條件",
    "other_data_class": "list-row__data",
    "other_cell_class": "job-requirement-table__data",
    "other_p_class": "m-0 r3 w-100",
}

#: Labelled rows of the description table, as (keyword, output column).
LABELLED_FIELDS = (
    ("管理責任", "management_responsibility"),
    ("上班時段", "work_shift"),
    ("遠端工作", "remote_work"),
    ("出差外派", "bt_exp"),
)

CHALLENGE_TITLE = "Just a moment..."
_JOB_ID = re.compile(r"/job/(\w+)")


def _is(tag: str, *classes: str):
    return lambda e: e.tag == tag and e.has_class(*classes)


# -- list pages -------------------------------------------------------------

def _card_fields(card: Element) -> dict:
    s = LIST_SELECTORS
    titles = [a for h2 in card.named("h2") for a in h2.named("a") if a.attr(GTM) == s["title_gtm"]]
    title_link = titles[0] if titles else None
    company = next((a for a in card.named("a") if a.attr(GTM) == s["company_gtm"]), None)
    industry = next((a for span in card.named("span") if s["industry_gtm"] in (span.attr(GTM) or "")
                     for a in span.named("a")), None)
    divs = card.named("div")
    infos = [a for div in divs if div.has_class(s["info_tags_class"]) for a in div.named("a")]

    def info_tag(key: str):
        return next((a.text() for a in infos if s[key] in (a.attr(GTM) or "")), None)

    tags = [a.text() for div in divs if div.has_class(s["other_tags_class"]) for a in div.named("a")]
    href = title_link.attr("href") if title_link is not None else None
    m = _JOB_ID.search(href) if href else None
    return {
        "job_title": title_link.text() if title_link is not None else None,
        "job_id": m.group(1) if m else None,
        "company": company.text() if company is not None else None,
        "industry": industry.text() if industry is not None else None,
        "location": info_tag("location_gtm"),
        "experience": info_tag("experience_gtm"),
        "education": info_tag("education_gtm"),
        "salary": info_tag("salary_gtm"),
        "tags": tags,
    }


def list_page_fields(html: str | None) -> dict:
    """Cards, page-wide dates and audit facts of one search-result page."""
    root = parse(html)
    divs = root.named("div")
    cards = [_card_fields(c) for c in divs if c.has_class(LIST_SELECTORS["card_class"])]
    for pos, c in enumerate(cards):
        c["card_pos"] = pos
    dates = [d.text() for d in divs if d.has_class(LIST_SELECTORS["date_class"])]
    out = {
        "title": page_title(root),
        "dates": dates,
        "cards": cards,
    }
    release(root)
    return out


# -- detail pages -----------------------------------------------------------

def _description(root: Element):
    """(found, text) by the first rule that finds an element."""
    s = DETAIL_SELECTORS
    cls = s["description_class"]
    el = root.find(_is("p", cls))
    if el is not None:
        return True, el.text()
    for h2 in root.find_all(lambda e: e.tag == "h2" and e.text() == s["description_heading"]):
        for sib in h2.following_siblings():
            if sib.tag == "p" and sib.class_contains(cls):
                return True, sib.text()
    for div in root.find_all(_is("div", cls)):
        p = div.find(lambda e: e.tag == "p")
        if p is not None:
            return True, p.text()
    return False, None


def _rows(root: Element, table_class: str) -> list[Element]:
    rows: list[Element] = []
    seen = set()
    for table in root.find_all(_is("div", table_class)):
        for r in table.find_all(_is("div", DETAIL_SELECTORS["row_class"])):
            if id(r) not in seen:
                seen.add(id(r))
                rows.append(r)
    return rows


def _label(row: Element) -> str:
    h3 = row.find(_is("h3", *DETAIL_SELECTORS["label_classes"]))
    return h3.text() if h3 is not None else ""


def _labelled(root: Element) -> dict:
    rows = _rows(root, DETAIL_SELECTORS["description_table_class"])
    out = {}
    for keyword, column in LABELLED_FIELDS:
        out[column] = None
        for r in rows:
            if keyword in _label(r):
                v = r.find(_is("div", *DETAIL_SELECTORS["value_classes"]))
                if v is not None:
                    out[column] = v.text()
                    break
    return out


def _languages(root: Element):
    for r in _rows(root, DETAIL_SELECTORS["requirement_table_class"]):
        if DETAIL_SELECTORS["languages_label"] in _label(r):
            u = r.find(lambda e: e.tag == "u")
            if u is not None:
                return u.text()
    return None


def _first_u_of(root: Element, cls: str) -> list[str]:
    out = []
    for a in root.find_all(_is("a", cls)):
        u = a.find(lambda e: e.tag == "u")
        if u is not None:
            out.append(u.text())
    return out


def _categories(root: Element) -> list[str]:
    s = DETAIL_SELECTORS
    out, seen = [], set()
    for item in root.find_all(_is("div", s["category_item_class"])):
        for pop in item.find_all(_is("div", s["popper_class"])):
            for u in pop.find_all(lambda e: e.tag == "u"):
                if id(u) not in seen:
                    seen.add(id(u))
                    out.append(u)
    return [u.text() for u in sorted(out, key=lambda e: e.at)]


def _other_conditions(root: Element):
    s = DETAIL_SELECTORS
    found = []
    for h3 in root.find_all(lambda e: e.tag == "h3" and s["other_label"] in e.own_text()):
        for anc in h3.ancestors():
            if anc.tag != "div" or not anc.class_contains(s["row_class"]):
                continue
            for sib in anc.following_siblings():
                if sib.tag != "div" or not sib.class_contains(s["other_data_class"]):
                    continue
                for cell in sib.find_all(lambda e: e.tag == "div" and e.class_contains(s["other_cell_class"])):
                    found.extend(cell.find_all(lambda e: e.tag == "p" and e.class_contains(s["other_p_class"])))
    if not found:
        return None
    return min(found, key=lambda e: e.at).text()


def detail_page_fields(html: str | None) -> dict:
    """Raw detail fields and audit facts of one posting page."""
    root = parse(html)
    s = DETAIL_SELECTORS
    has_desc, desc = _description(root)
    out = {
        "title": page_title(root),
        "has_description": has_desc,
        "has_tables": (root.find(_is("div", s["description_table_class"])) is not None
                       or root.find(_is("div", s["requirement_table_class"])) is not None),
        "job_description": desc,
        "job_categories": _categories(root),
        "tools": _first_u_of(root, s["tools_class"]),
        "work_skills": _first_u_of(root, s["skills_class"]),
        "languages": _languages(root),
        "other_conditions": _other_conditions(root),
    }
    out.update(_labelled(root))
    release(root)
    return out
