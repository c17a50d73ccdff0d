"""Operators for preparing language-model training data from document tables."""

import sys

from screenstat.functions.shipping import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
