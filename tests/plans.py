"""Reading physical plans in tests."""

import contextlib
import io


def plan_text(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()
