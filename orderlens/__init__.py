"""Order analytics on Spark.

Turns raw purchase logs, item change logs and a promotion calendar into staged
relations, a type-2 item history, purchase and purchase-item facts, business
reports and data-quality checks.  Every transformation is a lazy
``DataFrame -> DataFrame`` function, so Catalyst plans the whole chain.
"""

from orderlens.config import Params

__all__ = ["Params"]
