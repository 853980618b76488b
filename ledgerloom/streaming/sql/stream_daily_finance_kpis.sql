SELECT * FROM daily_finance_kpis
