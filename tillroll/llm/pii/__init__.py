"""Weakly supervised PII detection in text, using only DataFrame functions.

``candidates`` extracts spans by regex, ``labelers`` vote on them, ``model`` estimates each labeler's
reliability from corpus-wide votes, and ``redaction`` reports or masks the spans classified as PII.
"""
