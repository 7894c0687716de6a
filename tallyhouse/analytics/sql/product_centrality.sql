-- uses: basket_pair_counts
with recursive links as (
    select stock_code_a as stock_code, stock_code_b as neighbour, pair_baskets,
        pair_baskets / sum(pair_baskets) over (partition by stock_code_a) as share
    from basket_pair_counts
    where pair_baskets >= 3
), nodes as (
    select stock_code, count(*) as link_count, sum(pair_baskets)::bigint as link_weight
    from links
    group by stock_code
), scores(stock_code, step, n, score) as (
    select stock_code, 0, count(*) over (), 1 / count(*) over () from nodes
    union all
    select neighbour, step + 1, n, 0.15::double / n + 0.85 * sum(score * share)
    from scores join links using (stock_code)
    where step < 20
    group by neighbour, step, n
)
select nodes.*, score from nodes join scores using (stock_code) where step = 20
