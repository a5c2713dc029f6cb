"""Templates of common licence notices, used for licence detection."""

# Short notices and distinctive sentences from public licences, keyed by SPDX identifier where one exists.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": (
        "GNU Affero General Public License, version 3",
        "GNU Affero General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "apache.org/licenses/LICENSE-2.0",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        "under the BSD License",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY-4.0": (
        "CC BY 4.0",
        "Creative Commons Attribution 4.0",
        "creativecommons.org/licenses/by/4.0",
    ),
    "CC-BY-NC-4.0": (
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
        "creativecommons.org/licenses/by-nc/4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": (
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-SA-4.0": (
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
        "creativecommons.org/licenses/by-sa/4.0",
    ),
    "CC0-1.0": (
        "CC0 1.0",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "GPL-2.0": (
        "GNU General Public License, version 2",
        "either version 2 of the License",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "GPL-3.0": (
        "GNU General Public License, version 3",
        "either version 3 of the License",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
        " associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL-2.0": (
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
}
