"""Templates for common licence notices. Braces mark the key phrases required for a match."""

# (label, phrase) pairs for standalone phrases that match anywhere in a text.
MARKER_PHRASES = (
    ("cc-by", "{cc by}"),
    ("gpl", "{general public license}"),
    ("reserved", "{all rights reserved}"),
)

# Official licence notices and common short forms, labelled by SPDX identifier.
NOTICE_TEMPLATES = (
    ("agpl-3.0", "licensed under the {GNU Affero General Public License}"),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    (
        "apache-2.0",
        'Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "bsd-2-clause",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} provided "
        "that the following conditions are met: 1. Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer.",
    ),
    ("bsd-2-clause", "under the {BSD 2-Clause} License"),
    (
        "bsd-3-clause",
        "{Neither the name} of the copyright holder nor the names of its contributors may be used to {endorse or "
        "promote} products derived from this software without specific prior written permission.",
    ),
    ("bsd-3-clause", "under the {BSD 3-Clause} License"),
    (
        "cc-by-4.0",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    ("cc-by-4.0", "{CC BY 4.0}"),
    ("cc-by-nc", "licensed under a {Creative Commons Attribution-NonCommercial}"),
    ("cc-by-nc", "{CC BY-NC}"),
    ("cc-by-nd", "licensed under a {Creative Commons Attribution-NoDerivatives}"),
    ("cc-by-nd", "{CC BY-ND}"),
    ("cc-by-sa", "licensed under a {Creative Commons Attribution-ShareAlike}"),
    ("cc-by-sa", "{CC BY-SA}"),
    ("cc0-1.0", "{CC0 1.0} Universal"),
    ("epl-2.0", "available under the terms of the {Eclipse Public License} {2.0}"),
    ("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    (
        "gpl-2.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published "
        "by the Free Software Foundation; either {version 2} of the License, or (at your option) any later version.",
    ),
    ("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    (
        "gpl-3.0",
        "you can redistribute it and/or modify it under the terms of the {GNU General Public License} as published "
        "by the Free Software Foundation, either {version 3} of the License, or (at your option) any later version.",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee} is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("lgpl", "licensed under the {GNU Lesser General Public License}"),
    ("mit", "under the {MIT License}"),
    (
        "mit",
        "{Permission is hereby granted}, {free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    ("mpl-2.0", "under the {Mozilla Public License}, version {2.0}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}.",
    ),
)
