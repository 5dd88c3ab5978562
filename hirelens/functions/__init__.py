"""Column rules: absent markers, pay text, experience levels, tags, titles, skills, URLs.

Each rule is built from built-in Spark expressions so it runs inside
whole-stage code generation; none calls back into Python per row.
"""
