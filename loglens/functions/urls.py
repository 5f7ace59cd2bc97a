"""Visit URLs to (subject, teacher) pairs.

Two parsers exist because older jobs split URLs in two different ways, and
both results are still consumed:

- host form: the subject is the first label of the host and the teacher is
  the text after the line's last ``/``. Lines must look like ``http[s]://``
  URLs whose host contains a dot.
- positional form: split the line on ``/`` (trailing empty parts dropped);
  the subject is part 2 with every ``.cn`` removed and the teacher is part 3.

For ``http://a.b.cn/x/y`` the host form gives (``a``, ``y``) and the
positional form (``a.b``, ``x``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.fields import _col

# Scheme and host of a trimmed line; the host ends at '/', '?', '#' or the end.
HOST_PATTERN = r"^https?://([^/?#]*)"


def url_host(line: Column | str) -> Column:
    """Host of a ``http[s]://`` line after trimming spaces; NULL when it is not such a URL."""
    trimmed = F.trim(_col(line))
    return F.when(trimmed.rlike(HOST_PATTERN), F.regexp_extract(trimmed, HOST_PATTERN, 1))


def host_subject(line: Column | str) -> Column:
    """First host label, case kept; NULL unless the line is a URL whose host has a dot."""
    host = url_host(line)
    return F.when(host.contains("."), F.substring_index(host, ".", 1))


def host_teacher(line: Column | str) -> Column:
    """Text after the last '/' of the line as read; NULL when :func:`host_subject` is NULL."""
    line = _col(line)
    return F.when(host_subject(line).isNotNull(), F.substring_index(line, "/", -1))


def path_parts(line: Column | str) -> Column:
    """The line split on '/', with empty parts at the end dropped."""
    return F.split(F.regexp_replace(_col(line), "/+\\z", ""), "/", -1)


def positional_subject(line: Column | str) -> Column:
    """Part 2 of :func:`path_parts` without '.cn'; NULL when there are fewer than 4 parts."""
    parts = path_parts(line)
    return F.when(F.size(parts) >= 4, F.replace(F.get(parts, 2), F.lit(".cn"), F.lit("")))


def positional_teacher(line: Column | str) -> Column:
    """Part 3 of :func:`path_parts` as written; NULL when there are fewer than 4 parts."""
    parts = path_parts(line)
    return F.when(F.size(parts) >= 4, F.get(parts, 3))


def last_segment(line: Column | str) -> Column:
    """Last part of :func:`path_parts`: a trailing slash is ignored, '' stays ''."""
    return F.substring_index(F.regexp_replace(_col(line), "/+\\z", ""), "/", -1)
