"""Plain-Python statements of the indicator definitions, row by row, for differential tests."""

from __future__ import annotations

import math
import statistics


def sma(xs, n):
    return [None if i + 1 < n else sum(xs[i + 1 - n:i + 1]) / n for i in range(len(xs))]


def ema_raw(xs, alpha):
    out = []
    for i, x in enumerate(xs):
        out.append(x if i == 0 else (1 - alpha) * out[-1] + alpha * x)
    return out


def hide(xs, first_row):
    return [None if i + 1 < first_row else v for i, v in enumerate(xs)]


def macd_parts(close):
    e12, e26 = ema_raw(close, 2 / 13), ema_raw(close, 2 / 27)
    line = [a - b for a, b in zip(e12, e26)]
    signal = [None] * len(close)
    for i in range(25, len(close)):
        signal[i] = line[i] if i == 25 else 0.8 * signal[i - 1] + 0.2 * line[i]
    signal = hide(signal, 34)
    macd = hide(line, 26)
    hist = [None if s is None else m - s for m, s in zip(macd, signal)]
    return hide(e12, 12), hide(e26, 26), macd, signal, hist


def rsi(close):
    g = l = 0.0
    out = []
    for i in range(len(close)):
        d = 0.0 if i == 0 else close[i] - close[i - 1]
        gain, loss = max(d, 0.0), max(-d, 0.0)
        if i == 0:
            g, l = gain, loss
        else:
            g, l = g * 13 / 14 + gain / 14, l * 13 / 14 + loss / 14
        out.append(100.0 if l == 0 else 100 - 100 / (1 + g / l))
    return hide(out, 14)


def atr(high, low, close):
    tr = []
    for i in range(len(close)):
        if i == 0:
            tr.append(high[i] - low[i])
        else:
            p = close[i - 1]
            tr.append(max(high[i] - low[i], abs(high[i] - p), abs(low[i] - p)))
    out = [0.0] * len(close)
    if len(close) >= 14:
        out[13] = sum(tr[:14]) / 14
        for i in range(14, len(close)):
            out[i] = (13 * out[i - 1] + tr[i]) / 14
    return out


def obv(close, volume):
    out = []
    for i, v in enumerate(volume):
        prev = out[-1] if out else 0
        out.append(prev - v if i > 0 and close[i] < close[i - 1] else prev + v)
    return out


def returns(close, k):
    return [None if i < k or close[i - k] == 0 else close[i] / close[i - k] - 1 for i in range(len(close))]


def volatility(close):
    r = returns(close, 1)
    out = []
    for i in range(len(r)):
        window = r[max(0, i - 19):i + 1]
        ok = i >= 19 and all(x is not None for x in window)
        out.append(statistics.stdev(window) if ok else None)
    return out


def bollinger(close):
    mid = sma(close, 20)
    out = []
    for i, m in enumerate(mid):
        if m is None:
            out.append((None, None, None))
        else:
            sd = statistics.pstdev(close[i - 19:i + 1])
            out.append((m + 2 * sd, m, m - 2 * sd))
    return out


def close_enough(a, b, tol=1e-7):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
