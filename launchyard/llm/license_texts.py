"""Default templates for the license scan: short phrases and public license notices."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A text that indicates a license. Phrase templates must match in full."""

    label: str
    text: str
    is_phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", is_phrase=True),
    Template("gpl", "general public license", is_phrase=True),
    Template("reserved", "all rights reserved", is_phrase=True),
)

# License grants and standard notices, as published by the license stewards.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software."""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_BSD_THIRD_CLAUSE = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission."""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at"""
_GNU = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} General
    Public License as published by the Free Software Foundation"""
_UNLICENSE = """
    This is free and unencumbered software released into the public domain. Anyone is free to copy,
    modify, publish, use, compile, sell, or distribute this software, either in source code form or
    as a compiled binary, for any purpose, commercial or non-commercial, and by any means."""

NOTICES = (
    Template("agpl", _GNU.format("Affero")),
    Template("agpl", "under the GNU Affero General Public License"),
    Template("apache-2.0", _APACHE),
    Template("apache-2.0", "under the Apache License, Version 2.0"),
    Template("bsd-2-clause", _BSD),
    Template("bsd-3-clause", _BSD + _BSD_THIRD_CLAUSE),
    Template("cc-by", "Creative Commons Attribution 4.0 International License"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 1.0 Universal"),
    Template("gpl", _GNU.format("")),
    Template("gpl", "under the GNU General Public License"),
    Template("isc", _ISC),
    Template("lgpl", _GNU.format("Lesser")),
    Template("lgpl", "under the GNU Lesser General Public License"),
    Template("mit", _MIT),
    Template("mit", "under the MIT License"),
    Template("mpl-2.0", _MOZILLA),
    Template("unlicense", _UNLICENSE),
)

TEMPLATES = PHRASES + NOTICES
