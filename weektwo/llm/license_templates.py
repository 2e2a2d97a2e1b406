"""Text templates for detecting common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """Text that identifies a license. A `verbatim` template requires an exact phrase match."""

    label: str
    text: str
    verbatim: bool = False


# The names of the four most common licenses.
CORE_NAMES = (
    Template("gpl", "GNU General Public License", verbatim=True),
    Template("apache", "Apache License", verbatim=True),
    Template("cc-by", "CC BY", verbatim=True),
    Template("mit", "MIT License", verbatim=True),
)

# The names of other licenses, plus the "All rights reserved" notice.
OTHER_NAMES = (
    Template("agpl", "GNU Affero General Public License", verbatim=True),
    Template("lgpl", "GNU Lesser General Public License", verbatim=True),
    Template("gfdl", "GNU Free Documentation License", verbatim=True),
    Template("mpl", "Mozilla Public License", verbatim=True),
    Template("cc-by", "Creative Commons Attribution", verbatim=True),
    Template("cc-by-nc", "CC BY-NC", verbatim=True),
    Template("cc-by-nd", "CC BY-ND", verbatim=True),
    Template("cc-by-sa", "CC BY-SA", verbatim=True),
    Template("cc0", "CC0 1.0 Universal", verbatim=True),
    Template("all-rights-reserved", "All rights reserved", verbatim=True),
)

# Sentences from standard license notices, which are often reworded or omit the license name.
NOTICES = (
    Template(
        "apache",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file"
        " except in compliance with the License.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met.",
    ),
    Template(
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the GNU General Public License as published by the Free Software Foundation.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted.",
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free"
        " to copy, modify, publish, use, compile, sell, or distribute this software.",
    ),
)

TEMPLATES = (*CORE_NAMES, *OTHER_NAMES, *NOTICES)
