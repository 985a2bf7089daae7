"""DuckDB reference query for KMO adequacy. With three variables, the partial correlations have a closed form."""

KMO_ADEQUACY = """
WITH correlations AS (
    SELECT count(*) AS n_events, corr(product_id, category_id) AS ab, corr(product_id, price) AS ac,
        corr(category_id, price) AS bc
    FROM shop_events WHERE product_id IS NOT NULL AND category_id IS NOT NULL AND isfinite(price)
), squares AS (
    SELECT n_events, 1 + 2 * ab * ac * bc - ab * ab - ac * ac - bc * bc AS determinant,
        ab * ab AS r_ab, pow(ab - ac * bc, 2) / ((1 - ac * ac) * (1 - bc * bc)) AS p_ab,
        ac * ac AS r_ac, pow(ac - ab * bc, 2) / ((1 - ab * ab) * (1 - bc * bc)) AS p_ac,
        bc * bc AS r_bc, pow(bc - ab * ac, 2) / ((1 - ab * ab) * (1 - ac * ac)) AS p_bc
    FROM correlations
), sums AS (
    SELECT n_events, determinant, unnest(['product_id', 'category_id', 'price', 'overall']) AS variable,
        unnest([r_ab + r_ac, r_ab + r_bc, r_ac + r_bc, r_ab + r_ac + r_bc]) AS r,
        unnest([p_ab + p_ac, p_ab + p_bc, p_ac + p_bc, p_ab + p_ac + p_bc]) AS p
    FROM squares
)
SELECT variable, n_events, CASE WHEN determinant > 1e-12 AND isfinite(r / (r + p)) THEN r / (r + p) END AS kmo
FROM sums"""
