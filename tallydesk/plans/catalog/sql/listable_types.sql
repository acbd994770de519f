SELECT product_type, product_type AS base_type
FROM unnest([
    'HomeLoan', 'SavingsAccount', 'TermDeposit', 'BankAccount', 'PersonalLoan', 'CreditCard', 'BusinessLoan',
    'InternationalMoneyTransfer', 'ShareAccount', 'MarginLoan', 'CarInsurance', 'HomeInsurance', 'TravelInsurance',
    'PetInsurance', 'LandlordInsurance', 'LifeInsurance'
]) base (product_type)
UNION ALL
VALUES ('DebitCard', 'BankAccount'), ('CarLoan', 'PersonalLoan'), ('RewardsCreditCard', 'CreditCard')
