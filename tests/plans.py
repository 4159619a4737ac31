"""Reading physical plans as text, as ``DataFrame.explain`` prints them."""

import contextlib
import io


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()
