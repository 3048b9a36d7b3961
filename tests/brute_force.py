"""Brute-force pandas reference implementations of the numerical jobs, used to verify the Spark results."""

import math
from datetime import date

import numpy as np
import pandas as pd

KEY_COLUMNS = ["security_id", "month_end"]


def add_months(month: date, n: int) -> date:
    return (pd.Timestamp(month) + pd.offsets.MonthEnd(n)).date()


def get_feature_names(df: pd.DataFrame) -> list[str]:
    numeric = df.select_dtypes(float).drop(columns=["label", "norm"], errors="ignore")
    return list(numeric.dropna(axis=1, how="all"))


def labelled(panel: pd.DataFrame, target: str) -> pd.DataFrame:
    df = panel.sort_values(KEY_COLUMNS)
    df["label"] = df.groupby("security_id")[target].shift(-1)
    return df.drop(columns=target).dropna(subset="label")


def compute_distances(points: np.ndarray, query_point: np.ndarray) -> np.ndarray:
    squared_diffs = (points - query_point) ** 2
    n_shared = (~np.isnan(squared_diffs)).sum(axis=1)
    return np.sqrt(
        np.nansum(squared_diffs, axis=1) / np.where(n_shared > 0, n_shared, np.nan)
    )


def nearest_donors(
    df: pd.DataFrame, features: list[str], within_month: bool = False, pool=None
) -> pd.DataFrame:
    """Return each missing cell's KNN-imputed value (``filled``) and second-nearest donor distance (``second``)."""
    df = df.sort_values(KEY_COLUMNS)
    cells = []
    for _, group in df.groupby("month_end") if within_month else [(None, df)]:
        points = group[features].to_numpy()
        keys = group[KEY_COLUMNS].to_numpy()
        candidates = (
            points
            if pool is None
            else pool.sort_values(KEY_COLUMNS)[features].to_numpy()
        )
        for row, column in np.argwhere(np.isnan(points)):
            distances = compute_distances(candidates, points[row])
            values = candidates[:, column]
            eligible = np.flatnonzero(~np.isnan(distances) & ~np.isnan(values))
            donors = eligible[np.argsort(distances[eligible], kind="stable")[:2]]
            if len(donors) == 0:
                imputed = pd.Series(values).mean()
            elif distances[donors[0]] == 0:
                imputed = values[donors[distances[donors] == 0]].mean()
            else:
                imputed = np.average(values[donors], weights=1 / distances[donors])
            second_distance = distances[donors[1]] if len(donors) > 1 else np.nan
            cells.append((*keys[row], features[column], imputed, second_distance))
    return pd.DataFrame(cells, columns=[*KEY_COLUMNS, "feature", "filled", "second"])


def impute_missing(
    df: pd.DataFrame, features: list[str], within_month: bool = False, donors=None
) -> pd.DataFrame:
    fill_values = nearest_donors(df, features, within_month, donors).pivot(
        index=KEY_COLUMNS, columns="feature", values="filled"
    )
    return df.set_index(KEY_COLUMNS).fillna(fill_values).reset_index()


def scaled(df: pd.DataFrame, features: list[str]) -> pd.DataFrame:
    norms = np.linalg.norm(df[features], axis=1)
    return df.assign(**df[features].div(np.where(norms == 0, 1, norms), axis=0))


def prepared(panel: pd.DataFrame, target: str) -> pd.DataFrame:
    df = labelled(panel, target)
    return scaled(impute_missing(df, get_feature_names(df)), get_feature_names(df))


def select_top_features(df: pd.DataFrame) -> list[str]:
    abs_corr = df[get_feature_names(df)].corrwith(df.label).abs().fillna(-1)
    return sorted(sorted(abs_corr.index, key=lambda name: (abs_corr[name], name))[-10:])


def split(df: pd.DataFrame, train_start: date, test_month: date):
    return (
        df[(df.month_end >= train_start) & (df.month_end < test_month)],
        df[df.month_end == test_month],
    )


def walk_forward(
    df: pd.DataFrame, after: date = date(2003, 10, 1), before: date = date(2019, 1, 1)
):
    """Yield ``(train_start, test_month, train, test)`` for each walk-forward fold."""
    last_month = df.month_end.max()
    for train_start in sorted(set(df.month_end)):
        if after < train_start < min(before, last_month):
            test_month = min(add_months(train_start, 12), last_month)
            train, test = split(df, train_start, test_month)
            if len(test):
                yield train_start, test_month, train, test


def fit_least_squares(train: pd.DataFrame, features: list[str]) -> np.ndarray:
    return (
        np.linalg.pinv(train[features].to_numpy(), rcond=1e-13) @ train.label.to_numpy()
    )


def predicted(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str]
) -> pd.DataFrame:
    return test.assign(
        prediction=sum(
            test[f] * c for f, c in zip(features, fit_least_squares(train, features))
        )
    )


def errors(scored: pd.DataFrame) -> dict:
    error = scored.label - scored.prediction
    r2 = (
        1 - (error**2).mean() / scored.label.var(ddof=0)
        if scored.label.nunique() > 1
        else np.nan
    )
    return {"mae": error.abs().mean(), "mse": (error**2).mean(), "r2": r2}


def percentiles(values: pd.Series) -> pd.Series:
    n_lower = values.rank(method="min") - 1
    return np.maximum(1, -(-100 * n_lower // (values.count() - 1)))


def select_picks(df: pd.DataFrame, *bounds: date) -> pd.DataFrame:
    features = select_top_features(df)
    folds = [
        predicted(train, test, features).assign(train_start=train_start)
        for train_start, _, train, test in walk_forward(df, *bounds)
    ]
    scored = pd.concat(folds, ignore_index=True)
    scored["percentile"] = scored.groupby("train_start").prediction.transform(
        percentiles
    )
    scored["is_final"] = scored.train_start == scored.groupby(
        "month_end"
    ).train_start.transform("max")
    return scored[scored.percentile > 70]


def growth(returns: pd.Series) -> pd.Series:
    return (1 + returns.where(returns >= -1)).cumprod()


def backtest(picks: pd.DataFrame, returns: pd.DataFrame) -> pd.DataFrame:
    holdings = picks[["month_end", "asset_id"]].drop_duplicates()
    monthly = holdings.merge(returns).groupby("month_end").ret.mean().to_frame()
    monthly.insert(0, "n_held", holdings.groupby("month_end").size())
    monthly_returns = monthly.ret.dropna()
    x = percentiles(monthly_returns.round(10))
    y = 100 * monthly_returns
    ic = x @ y / (x @ x)
    t_stat = ic / math.sqrt(((y - ic * x) ** 2).sum() / (len(x) - 1) / (x @ x))
    p_value = f_survival_function(t_stat**2, 1, len(x) - 1)
    return monthly.assign(
        growth=growth(monthly.ret), ic=ic, t_stat=t_stat, p_value=p_value
    ).reset_index()


NODES, WEIGHTS = np.polynomial.legendre.leggauss(200)


def f_survival_function(statistic: float, df_model: int, df_resid: int) -> float:
    """Compute the F upper tail by integrating the beta density, with a trigonometric substitution for smoothness."""
    max_angle = math.atan2(math.sqrt(df_resid), math.sqrt(df_model * statistic))
    angles = (NODES + 1) * max_angle / 2
    log_beta = (
        math.lgamma(df_model / 2)
        + math.lgamma(df_resid / 2)
        - math.lgamma((df_model + df_resid) / 2)
    )
    density = (
        np.sin(angles) ** (df_resid - 1)
        * np.cos(angles) ** (df_model - 1)
        / math.exp(log_beta)
    )
    tail_prob = max_angle * WEIGHTS @ density
    return 0.0 if tail_prob < 1e-12 else tail_prob


def t_critical(dof: int) -> float:
    low, high = 1.0, 20.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if f_survival_function(mid**2, 1, dof) > 0.05 else (low, mid)
        )
    return low


def regression_summary(train: pd.DataFrame, features: list[str]):
    """Fit OLS with an intercept; return its terms, fit statistics and residual diagnostics, or None if degenerate."""
    train = train.sort_values(["month_end", "security_id"])
    x = np.column_stack([np.ones(len(train)), train[features]])
    y = train.label.to_numpy()
    n, k = x.shape
    if n <= k or np.linalg.matrix_rank(x) < k:
        return None
    coef = np.linalg.lstsq(x, y)[0]
    residuals = y - x @ coef
    sse, sst = residuals @ residuals, n * y.var()
    std_err = np.sqrt(np.diag(np.linalg.inv(x.T @ x)) * sse / (n - k))
    terms = pd.DataFrame(
        {"term": ["const", *features], "coef": coef, "std_err": std_err}
    )
    terms["t_stat"] = coef / std_err
    terms["p_value"] = [f_survival_function(t**2, 1, n - k) for t in terms.t_stat]
    half_width = t_critical(n - k) * std_err
    f_stat = (sst - sse) / (k - 1) / (sse / (n - k))
    log_likelihood = -n / 2 * (math.log(2 * math.pi * sse / n) + 1)
    statistics = {
        "n": n,
        "df_model": k - 1,
        "df_resid": n - k,
        "r2": 1 - sse / sst,
        "adj_r2": 1 - sse / (n - k) / (sst / (n - 1)),
        "f_stat": f_stat,
        "f_p_value": f_survival_function(f_stat, k - 1, n - k),
        "log_likelihood": log_likelihood,
        "aic": 2 * k - 2 * log_likelihood,
        "bic": k * math.log(n) - 2 * log_likelihood,
        "condition_number": np.linalg.cond(x),
    }
    standardized = (residuals - residuals.mean()) / residuals.std()
    skew = (standardized**3).mean()
    kurtosis = (standardized**4).mean()
    jarque_bera = n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)
    diagnostics = {
        "n": n,
        "skew": skew,
        "kurtosis": kurtosis,
        "jarque_bera": jarque_bera,
        "jb_p_value": math.exp(-jarque_bera / 2),
        "durbin_watson": (np.diff(residuals) ** 2).sum() / sse,
    }
    return (
        terms.assign(ci_low=coef - half_width, ci_high=coef + half_width),
        statistics,
        diagnostics,
    )


def predict_exact_svr(
    train: pd.DataFrame, test: pd.DataFrame, features: list[str], epsilon=0.1
) -> np.ndarray:
    """Predict with an exact RBF-kernel SVR (C=1), solving the dual by sequential minimal optimization (SMO)."""
    x = train[features].to_numpy()
    y = train.label.to_numpy()

    def rbf_kernel(points):
        return np.exp(
            -((points[:, None] - x) ** 2).sum(axis=2) / (len(features) * x.var())
        )

    gram = rbf_kernel(x)
    beta = np.zeros(len(y))
    residuals = y.copy()
    while True:
        grad_up = np.where(
            beta < 1, residuals - np.where(beta >= 0, epsilon, -epsilon), -np.inf
        )
        grad_down = np.where(
            beta > -1, residuals - np.where(beta > 0, epsilon, -epsilon), np.inf
        )
        i, j = grad_up.argmax(), grad_down.argmin()
        if grad_up[i] - grad_down[j] < 1e-4:
            return (
                rbf_kernel(test[features].to_numpy()) @ beta
                + (grad_up[i] + grad_down[j]) / 2
            )
        max_step = min((beta[i] >= 0) - beta[i], beta[j] + (beta[j] <= 0))
        step = min(
            max_step, (grad_up[i] - grad_down[j]) / max(2 - 2 * gram[i, j], 1e-12)
        )
        beta[[i, j]] += step, -step
        residuals -= step * (gram[i] - gram[j])
