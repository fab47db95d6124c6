"""LLM training data preparation: text filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this subpackage.
"""

import sys

from nightledger.runtime import register_module_by_value

register_module_by_value(sys.modules[__name__])
