['USD', 'EUR', 'RUB', 'GBP', 'CNY']
