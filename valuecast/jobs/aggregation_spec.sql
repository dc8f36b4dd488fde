-- Aggregates the automatic spec keeps per activity table after exclusions and pruning.
WITH s AS (
SELECT 'finance_hourly' AS source_table, 'client_id' AS column_a, 'partner_id' AS column_b, regr_count(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'client_id' AS column_a, 'deposit_amount_eur' AS column_b, regr_count(CAST(deposit_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(deposit_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(deposit_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(deposit_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'client_id' AS column_a, 'withdrawal_amount_eur' AS column_b, regr_count(CAST(withdrawal_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(withdrawal_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(withdrawal_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(withdrawal_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'client_id' AS column_a, 'paid_bonus_amount_eur' AS column_b, regr_count(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'client_id' AS column_a, 'cashback_bonus_amount_eur' AS column_b, regr_count(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'partner_id' AS column_a, 'deposit_amount_eur' AS column_b, regr_count(CAST(deposit_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(deposit_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(deposit_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(deposit_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'partner_id' AS column_a, 'withdrawal_amount_eur' AS column_b, regr_count(CAST(withdrawal_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(withdrawal_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(withdrawal_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(withdrawal_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'partner_id' AS column_a, 'paid_bonus_amount_eur' AS column_b, regr_count(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'partner_id' AS column_a, 'cashback_bonus_amount_eur' AS column_b, regr_count(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'deposit_amount_eur' AS column_a, 'withdrawal_amount_eur' AS column_b, regr_count(CAST(withdrawal_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS n, regr_sxy(CAST(withdrawal_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS sxy, regr_sxx(CAST(withdrawal_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS sxx, regr_syy(CAST(withdrawal_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'deposit_amount_eur' AS column_a, 'paid_bonus_amount_eur' AS column_b, regr_count(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS n, regr_sxy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS sxy, regr_sxx(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS sxx, regr_syy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'deposit_amount_eur' AS column_a, 'cashback_bonus_amount_eur' AS column_b, regr_count(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS n, regr_sxy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS sxy, regr_sxx(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS sxx, regr_syy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(deposit_amount_eur AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'withdrawal_amount_eur' AS column_a, 'paid_bonus_amount_eur' AS column_b, regr_count(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS n, regr_sxy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS sxy, regr_sxx(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS sxx, regr_syy(CAST(paid_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'withdrawal_amount_eur' AS column_a, 'cashback_bonus_amount_eur' AS column_b, regr_count(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS n, regr_sxy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS sxy, regr_sxx(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS sxx, regr_syy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(withdrawal_amount_eur AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'finance_hourly' AS source_table, 'paid_bonus_amount_eur' AS column_a, 'cashback_bonus_amount_eur' AS column_b, regr_count(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(paid_bonus_amount_eur AS DOUBLE)) AS n, regr_sxy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(paid_bonus_amount_eur AS DOUBLE)) AS sxy, regr_sxx(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(paid_bonus_amount_eur AS DOUBLE)) AS sxx, regr_syy(CAST(cashback_bonus_amount_eur AS DOUBLE), CAST(paid_bonus_amount_eur AS DOUBLE)) AS syy FROM finance_hourly
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'client_id' AS column_a, 'partner_id' AS column_b, regr_count(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'client_id' AS column_a, 'bet_count' AS column_b, regr_count(CAST(bet_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(bet_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bet_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(bet_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'client_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'client_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'partner_id' AS column_a, 'bet_count' AS column_b, regr_count(CAST(bet_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(bet_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bet_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(bet_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'partner_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'partner_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'bet_count' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(bet_count AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(bet_count AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(bet_count AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(bet_count AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'bet_count' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(bet_count AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(bet_count AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(bet_count AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(bet_count AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'sportsbook_bets' AS source_table, 'stake' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS syy FROM sportsbook_bets
UNION ALL
SELECT 'bet_selections' AS source_table, 'client_id' AS column_a, 'partner_id' AS column_b, regr_count(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM bet_selections
UNION ALL
SELECT 'bet_selections' AS source_table, 'client_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM bet_selections
UNION ALL
SELECT 'bet_selections' AS source_table, 'client_id' AS column_a, 'odds' AS column_b, regr_count(CAST(odds AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(odds AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(odds AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(odds AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM bet_selections
UNION ALL
SELECT 'bet_selections' AS source_table, 'partner_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM bet_selections
UNION ALL
SELECT 'bet_selections' AS source_table, 'partner_id' AS column_a, 'odds' AS column_b, regr_count(CAST(odds AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(odds AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(odds AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(odds AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM bet_selections
UNION ALL
SELECT 'bet_selections' AS source_table, 'stake' AS column_a, 'odds' AS column_b, regr_count(CAST(odds AS DOUBLE), CAST(stake AS DOUBLE)) AS n, regr_sxy(CAST(odds AS DOUBLE), CAST(stake AS DOUBLE)) AS sxy, regr_sxx(CAST(odds AS DOUBLE), CAST(stake AS DOUBLE)) AS sxx, regr_syy(CAST(odds AS DOUBLE), CAST(stake AS DOUBLE)) AS syy FROM bet_selections
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'casino_player_id' AS column_b, regr_count(CAST(casino_player_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(casino_player_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(casino_player_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(casino_player_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'partner_id' AS column_b, regr_count(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'game_id' AS column_b, regr_count(CAST(game_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(game_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(game_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(game_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'provider_id' AS column_b, regr_count(CAST(provider_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(provider_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(provider_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(provider_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'product_id' AS column_b, regr_count(CAST(product_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(product_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(product_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(product_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'bonus_id' AS column_b, regr_count(CAST(bonus_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(bonus_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bonus_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(bonus_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'tournament_id' AS column_b, regr_count(CAST(tournament_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'client_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(client_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'partner_id' AS column_b, regr_count(CAST(partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'game_id' AS column_b, regr_count(CAST(game_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(game_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(game_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(game_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'provider_id' AS column_b, regr_count(CAST(provider_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(provider_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(provider_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(provider_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'product_id' AS column_b, regr_count(CAST(product_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(product_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(product_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(product_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'bonus_id' AS column_b, regr_count(CAST(bonus_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(bonus_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bonus_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(bonus_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'tournament_id' AS column_b, regr_count(CAST(tournament_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'casino_player_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(casino_player_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'game_id' AS column_b, regr_count(CAST(game_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(game_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(game_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(game_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'provider_id' AS column_b, regr_count(CAST(provider_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(provider_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(provider_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(provider_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'product_id' AS column_b, regr_count(CAST(product_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(product_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(product_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(product_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'bonus_id' AS column_b, regr_count(CAST(bonus_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(bonus_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bonus_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(bonus_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'tournament_id' AS column_b, regr_count(CAST(tournament_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'partner_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'provider_id' AS column_b, regr_count(CAST(provider_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(provider_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(provider_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(provider_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'product_id' AS column_b, regr_count(CAST(product_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(product_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(product_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(product_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'bonus_id' AS column_b, regr_count(CAST(bonus_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(bonus_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bonus_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(bonus_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'tournament_id' AS column_b, regr_count(CAST(tournament_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'game_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(game_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(game_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(game_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'provider_id' AS column_a, 'product_id' AS column_b, regr_count(CAST(product_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS n, regr_sxy(CAST(product_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxy, regr_sxx(CAST(product_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxx, regr_syy(CAST(product_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'provider_id' AS column_a, 'bonus_id' AS column_b, regr_count(CAST(bonus_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS n, regr_sxy(CAST(bonus_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bonus_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxx, regr_syy(CAST(bonus_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'provider_id' AS column_a, 'tournament_id' AS column_b, regr_count(CAST(tournament_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'provider_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(provider_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'provider_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(provider_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(provider_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'provider_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(provider_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(provider_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'provider_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(provider_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(provider_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(provider_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'product_id' AS column_a, 'bonus_id' AS column_b, regr_count(CAST(bonus_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS n, regr_sxy(CAST(bonus_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxy, regr_sxx(CAST(bonus_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxx, regr_syy(CAST(bonus_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'product_id' AS column_a, 'tournament_id' AS column_b, regr_count(CAST(tournament_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'product_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(product_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'product_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(product_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(product_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'product_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(product_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(product_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'product_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(product_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(product_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(product_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'bonus_id' AS column_a, 'tournament_id' AS column_b, regr_count(CAST(tournament_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'bonus_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'bonus_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'bonus_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'bonus_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(bonus_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'tournament_id' AS column_a, 'tournament_partner_id' AS column_b, regr_count(CAST(tournament_partner_id AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS n, regr_sxy(CAST(tournament_partner_id AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxy, regr_sxx(CAST(tournament_partner_id AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxx, regr_syy(CAST(tournament_partner_id AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'tournament_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'tournament_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'tournament_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(tournament_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'tournament_partner_id' AS column_a, 'spin_count' AS column_b, regr_count(CAST(spin_count AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS n, regr_sxy(CAST(spin_count AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(spin_count AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(spin_count AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'tournament_partner_id' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'tournament_partner_id' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(tournament_partner_id AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'spin_count' AS column_a, 'stake' AS column_b, regr_count(CAST(stake AS DOUBLE), CAST(spin_count AS DOUBLE)) AS n, regr_sxy(CAST(stake AS DOUBLE), CAST(spin_count AS DOUBLE)) AS sxy, regr_sxx(CAST(stake AS DOUBLE), CAST(spin_count AS DOUBLE)) AS sxx, regr_syy(CAST(stake AS DOUBLE), CAST(spin_count AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'spin_count' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(spin_count AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(spin_count AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(spin_count AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(spin_count AS DOUBLE)) AS syy FROM casino_spins
UNION ALL
SELECT 'casino_spins' AS source_table, 'stake' AS column_a, 'winnings' AS column_b, regr_count(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS n, regr_sxy(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS sxy, regr_sxx(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS sxx, regr_syy(CAST(winnings AS DOUBLE), CAST(stake AS DOUBLE)) AS syy FROM casino_spins
),
c AS (SELECT source_table, column_a, column_b,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM s),
cols(source_table, "column", pos) AS (VALUES ('finance_hourly', 'client_id', 1), ('finance_hourly', 'partner_id', 2), ('finance_hourly', 'deposit_amount_eur', 3), ('finance_hourly', 'withdrawal_amount_eur', 4), ('finance_hourly', 'paid_bonus_amount_eur', 5), ('finance_hourly', 'cashback_bonus_amount_eur', 6), ('sportsbook_bets', 'client_id', 1), ('sportsbook_bets', 'partner_id', 2), ('sportsbook_bets', 'bet_count', 3), ('sportsbook_bets', 'stake', 4), ('sportsbook_bets', 'winnings', 5), ('bet_selections', 'client_id', 1), ('bet_selections', 'partner_id', 2), ('bet_selections', 'stake', 3), ('bet_selections', 'odds', 4), ('casino_spins', 'client_id', 1), ('casino_spins', 'casino_player_id', 2), ('casino_spins', 'partner_id', 3), ('casino_spins', 'game_id', 4), ('casino_spins', 'provider_id', 5), ('casino_spins', 'product_id', 6), ('casino_spins', 'bonus_id', 7), ('casino_spins', 'tournament_id', 8), ('casino_spins', 'tournament_partner_id', 9), ('casino_spins', 'spin_count', 10), ('casino_spins', 'stake', 11), ('casino_spins', 'winnings', 12)),
hits AS (SELECT c.source_table, c.column_b, arg_min(c.column_a, p.pos) AS first_match
         FROM c JOIN cols p ON p.source_table = c.source_table AND p."column" = c.column_a
         WHERE c.r IS NOT NULL AND abs(c.r) > 0.8 GROUP BY 1, 2),
bools(source_table, "column") AS (VALUES ('sportsbook_bets', 'is_live'), ('casino_spins', 'is_bonus'), ('casino_spins', 'is_rake_transaction'), ('casino_spins', 'is_calculated'), ('casino_spins', 'is_rollbacked'), ('casino_spins', 'is_tournament_transaction')),
excl(source_table, "column") AS (VALUES ('finance_hourly', 'client_id'), ('finance_hourly', 'timestamp_hour'), ('finance_hourly', 'partner_id'), ('finance_hourly', 'currency_id'), ('sportsbook_bets', 'client_id'), ('sportsbook_bets', 'timestamp_hour'), ('sportsbook_bets', 'report_dts'), ('sportsbook_bets', 'partner_id'), ('sportsbook_bets', 'source_name'), ('sportsbook_bets', 'bet_type_name'), ('sportsbook_bets', 'currency_id'), ('bet_selections', 'client_id'), ('bet_selections', 'timestamp_hour'), ('bet_selections', 'partner_id'), ('bet_selections', 'source_name'), ('bet_selections', 'bet_type_name'), ('bet_selections', 'currency_id'), ('casino_spins', 'client_id'), ('casino_spins', 'timestamp_hour'), ('casino_spins', 'casino_player_id'), ('casino_spins', 'partner_id'), ('casino_spins', 'currency_id'), ('casino_spins', 'game_id'), ('casino_spins', 'provider_id'), ('casino_spins', 'product_id'), ('casino_spins', 'bonus_id'), ('casino_spins', 'tournament_id'), ('casino_spins', 'tournament_partner_id'), ('casino_spins', 'is_bonus'), ('casino_spins', 'is_rake_transaction'), ('casino_spins', 'is_calculated'), ('casino_spins', 'is_rollbacked'), ('casino_spins', 'is_tournament_transaction')),
keep_num AS (SELECT cols.source_table, cols."column" FROM cols
  LEFT JOIN hits ON hits.source_table = cols.source_table AND hits.column_b = cols."column"
  WHERE hits.first_match IS NULL
    AND NOT EXISTS (SELECT 1 FROM excl e WHERE e.source_table = cols.source_table AND e."column" = cols."column")),
keep_bool AS (SELECT b.source_table, b."column" FROM bools b
  WHERE NOT EXISTS (SELECT 1 FROM excl e WHERE e.source_table = b.source_table AND e."column" = b."column"))
SELECT source_table, "column", fn FROM keep_num, (VALUES ('sum'), ('count')) f(fn)
UNION ALL
SELECT source_table, "column", fn FROM keep_bool, (VALUES ('sum'), ('mean')) f(fn)
