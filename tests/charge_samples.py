"""Small made-up charging sessions for tests, with the results worked out by hand."""

from __future__ import annotations

import datetime as dt

from solvolt.sources.tables import CHARGE_LOG, CHARGE_SESSIONS

START = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
LARGE_ID = 9_007_199_254_740_993
CC, TRANSITION, CV, FULL, IDLE = "CHARGING_CC", "TRANSITION", "CHARGING_CV", "FULL", "IDLE"


def sample(session, seq, time_s, voltage=3.7, current=1.0, temp=25.0, pwm=10.0, soc=None, received_s=0.0, charger=LARGE_ID):
    ts = START + dt.timedelta(seconds=time_s)
    return (session, charger, seq, ts, float(time_s), voltage, current, temp, pwm, soc, ts + dt.timedelta(seconds=received_s))


def made_up_samples() -> list[tuple]:
    """A full charge, a late start, a discharge, a pause of seven hours, no voltages, and a single sample during the pause."""
    hour = 3600.0
    full = [sample(1, k, k / 2, voltage=4.19, current=1.0 if k < 6 else 0.05) for k in range(8)]
    full[3] = sample(1, 3, 1.5, voltage=4.19, pwm=12.0)
    # The first voltage is missing, and sample 1 was sent twice: the later copy lost its voltage.
    late_start = [
        sample(2, 0, 0, voltage=None, temp=42.0, current=0.9),
        sample(2, 1, 1, voltage=3.85, temp=42.0, current=0.9),
        sample(2, 1, 1, voltage=None, temp=None, current=0.9, received_s=90),
        sample(2, 2, 2, voltage=3.9, temp=42.0, current=0.9),
        sample(2, 3, 3, voltage=3.9, temp=2.0, current=0.4),
    ]
    discharge = [sample(3, k, 360 * k, voltage=4.2, current=i) for k, i in enumerate([0.0, 2.5, -2.5, -2.5])]
    pause = [sample(4, k, t, voltage=[3.75, 4.0, 4.19, 4.19][k], current=0.5) for k, t in enumerate([0, 720, 720 + 7 * hour, 1440 + 7 * hour])]
    silent = [sample(5, k, k, voltage=None) for k in range(3)]
    return full + late_start + discharge + pause + silent + [sample(6, 0, 6.9 * hour)]


def made_up_sessions() -> list[tuple]:
    """Session 2 begins to charge at its third sample; sessions 3 and 4 have a capacity of 1 Ah; 5 and 6 have no profile."""
    return [(1, 1, START, 1.0, 1.1, 2.2, 0), (2, 1, START, None, 1.1, None, 2), (3, 1, START, None, None, 1.0, None), (4, 1, START, 0.9, None, 1.0, None)]


#: (session, seq): state and estimated charge. 4.19 V reads as 0.98, 3.85 V as 0.4, 3.75 V as 0.2.
EXPECTED = {
    **{(1, k): (state, None) for k, state in enumerate([CC, TRANSITION, TRANSITION, TRANSITION, TRANSITION, CV, FULL, FULL])},
    **{(2, k): (state, None) for k, state in enumerate([IDLE, IDLE, CC, CC])},
    (1, 0): (CC, 0.98),
    (2, 0): (IDLE, 0.4),
    (3, 0): (CC, 1.0),
    (3, 1): (FULL, 1.0),
    (3, 2): (FULL, 0.75),
    (3, 3): (FULL, 0.5),
    (4, 0): (CC, 0.2),
    (4, 1): (CC, 0.3),
    (4, 2): (TRANSITION, 1.0),
    (4, 3): (CV, 1.0),
    (6, 0): (CC, None),
    **{(5, k): (CC, k * 1.0 / 3600 / 2.2) for k in range(3)},
}


def log_frame(spark, rows):
    return spark.createDataFrame(rows, CHARGE_LOG)


def session_frame(spark):
    return spark.createDataFrame(made_up_sessions(), CHARGE_SESSIONS)
