-- Daily offered totals over the whole mart span under both offered formulas.
WITH r AS (
    SELECT row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment,
           CAST(SUM(accepted) AS BIGINT) AS accepted,
           CAST(SUM(abandoned) AS BIGINT) AS abandoned,
           CAST(SUM(abandoned_invite) AS BIGINT) AS abandoned_invite,
           CAST(SUM(entered) AS BIGINT) AS entered,
           CAST(SUM(abandoned_short) AS BIGINT) AS abandoned_short
    FROM queue_interval
    WHERE row_date BETWEEN DATE '2019-10-01' AND DATE '2023-03-31'
    GROUP BY row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress,
       cagtfn_ent_client, ent_consortium, ent_contactconstituenttype, ent_function,
       ent_language, ent_programcd, ent_subfunction, orx_cagaccount, orx_cagcarrier,
       orx_caggroup, interaction_type_code, interaction_type_sk, ent_offshorerestrictflag,
       media_name, group_combination_key, interaction_subtype_code, ent_sector,
       cagtfn_ent_marketsegment
),
d AS (
    SELECT row_date,
           CAST(SUM(accepted + CASE WHEN row_date >= DATE '2022-07-01' THEN abandoned + abandoned_invite ELSE abandoned END) AS BIGINT) AS offered_new,
           CAST(SUM(entered - abandoned_short) AS BIGINT) AS offered_old
    FROM r
    GROUP BY row_date
)
SELECT row_date, offered_new, offered_old, offered_new - offered_old AS difference
FROM d
